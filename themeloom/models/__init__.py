"""Iterative models over the document-term matrix. Both the documents and the model stay partitioned."""
