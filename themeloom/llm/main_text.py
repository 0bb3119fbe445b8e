"""Extract the main text of web pages using line-block distribution (Chen, 2010).

After markup is stripped, an article is a dense region of long lines, while boilerplate consists of sparse, short
lines. Text lengths are summed over a sliding window of lines. A content region starts where this sum becomes
nonzero and ends where it returns to zero, provided that it reaches a threshold in between.
"""

from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeloom.llm.batches import with_text_columns
from themeloom.llm.markup import strip_markup


@dataclass(frozen=True)
class LineBlockConfig:
    """Settings for separating content regions from boilerplate.

    :param window: the number of lines per block, and thus the number of consecutive empty lines that end a region.
    :param surge: the character count that at least one block in a region must reach, capped at the size of the
        page's largest block.
    :param min_share: the minimum size of a retained region, as a fraction of the page's largest region.
    """

    window: int = 3
    surge: int = 86
    min_share: float = 0.4

    def extract(self, html: str) -> str:
        lines = strip_markup(html, gap=self.window)
        regions = self.stretches([line.length for line in lines])
        return "\n".join(
            line.text for start, end in regions for line in lines[start:end]
        )

    def stretches(self, lengths: list[int]) -> list[tuple[int, int]]:
        """Return the half-open line range of each content region."""
        offsets = list(accumulate(lengths + [0] * (self.window - 1), initial=0))
        block_sizes = [
            offsets[i + 1] - offsets[max(i + 1 - self.window, 0)]
            for i in range(len(offsets) - 1)
        ]
        threshold = min(self.surge, max(block_sizes, default=0))

        region_sizes, start = {}, 0
        for has_text, run in groupby(block_sizes, bool):
            run = list(run)
            end = start + len(run)
            if has_text and max(run) >= threshold:
                region_sizes[start, end - self.window + 1] = (
                    offsets[end] - offsets[start]
                )
            start = end
        min_size = self.min_share * max(region_sizes.values(), default=0)
        return [region for region, size in region_sizes.items() if size >= min_size]


def extract_main_text(
    pages: DataFrame, config: LineBlockConfig | None = None
) -> DataFrame:
    """Add the main ``text`` extracted from the full ``html``, and ``n_chars``, its length in code points.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines in page order. Regions tied in size are all kept. Null or boilerplate-only pages produce empty text.
    Rows are processed independently, including duplicates. Existing columns with the same names are overwritten.
    """
    extract = (config or LineBlockConfig()).extract
    extracted = with_text_columns(
        pages,
        lambda html_batch: [[extract(html or "") for html in html_batch.to_pylist()]],
        "text string",
        "html",
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))
