"""Size statistics and previews of raw input text files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.ranking import top_k_per_group
from clickloom.sources.text_files import TextFiles, file_name


def file_sizes(files: TextFiles) -> DataFrame:
    """Return each file's line, blank line and character counts, and its maximum line length."""
    line_length = F.length("line").cast("bigint")
    lengths_by_path = (
        files.lines().select("path", line_length.alias("chars")).groupBy("path")
    )
    sizes = lengths_by_path.agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("chars") == 0).alias("n_blank"),
        F.sum("chars").alias("n_chars"),
        F.max("chars").alias("max_chars"),
    )
    totals = (F.sum(name).alias(name) for name in ("n_lines", "n_blank", "n_chars"))
    return sizes.groupBy(file_name()).agg(
        *totals, F.max("max_chars").alias("max_chars")
    )


def first_lines(files: TextFiles, count: int = 2) -> DataFrame:
    """Return the first ``count`` lines of every file with their zero-based ``position``, without reading the rest."""
    heads = files.heads(count).select("*", file_name())
    preview = top_k_per_group(heads, ["file_name"], ["path", "block", "row"], count)
    return preview.select("file_name", "position", "line")
