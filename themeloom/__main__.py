import sys

from themeloom.cli import main

sys.exit(main())
