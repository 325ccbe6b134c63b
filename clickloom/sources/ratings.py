"""Parse rating, movie catalog and new-user answer files. Fields are ``::``-delimited and never quoted or trimmed."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.columns import all_not_null, once
from clickloom.functions.text import (
    has_second_field,
    parse_decimal,
    parse_integer,
    split_fields,
)
from clickloom.sources.text_files import number_lines
from clickloom.storage.scratch import materialize

SEPARATOR = "::"
RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")


@dataclass(frozen=True)
class ParsedLines:
    """All input lines with their parsed fields and a ``valid`` flag. ``input_columns`` lists the original columns."""

    rows: DataFrame
    input_columns: Sequence[str]

    @property
    def valid(self) -> DataFrame:
        """Successfully parsed rows, without the raw text."""
        return self.rows.filter("valid").drop("line", "valid")

    @property
    def invalid(self) -> DataFrame:
        """Rows that failed to parse, with only the input columns."""
        return self.rows.filter("NOT valid").select(*self.input_columns)

    def stored(self) -> "ParsedLines":
        """Materialize the rows to avoid reparsing, keeping the raw text only for invalid lines."""
        return replace(
            self,
            rows=materialize(
                self.rows.withColumn("line", F.when(~F.col("valid"), F.col("line")))
            ),
        )

    def numbered(self) -> "ParsedLines":
        """Add ``file_name`` and ``line_no`` to materialized lines that were read from text files."""
        return ParsedLines(number_lines(self.rows), ["file_name", "line_no", "line"])

    def quarantine(self, path: str) -> DataFrame:
        """Write the invalid rows to ``path`` as Parquet and return the valid rows, parsing the text only once."""
        parsed = self.stored()
        parsed.invalid.write.parquet(path)
        return parsed.valid


def parse_ratings(lines: DataFrame) -> ParsedLines:
    """Parse ``user_id::item_id::rating::ts`` lines. Extra fields are ignored and the rating range is not validated."""
    fields = F.col("_fields")
    record = F.struct(
        parse_integer(F.get(fields, 0)).alias("user_id"),
        parse_integer(F.get(fields, 1)).alias("item_id"),
        parse_decimal(F.get(fields, 2)).alias("rating"),
        parse_integer(F.get(fields, 3)).alias("ts"),
    )
    records = _with_fields(lines, len(RATING_COLUMNS)).withColumn(
        "_record", once(record)
    )
    parsed_df = records.select(*lines.columns, "_record.*")
    return ParsedLines(
        parsed_df.withColumn("valid", all_not_null(*RATING_COLUMNS)), lines.columns
    )


def parse_movies(lines: DataFrame) -> ParsedLines:
    """Parse ``item_id::title`` lines. The title is preserved verbatim and extra fields are ignored."""
    fields = F.col("_fields")
    item_id = parse_integer(F.get(fields, 0))
    parsed_df = _with_fields(lines, 2).select(
        *lines.columns,
        item_id.alias("item_id"),
        F.get(fields, 1).alias("title"),
        (
            item_id.isNotNull() & has_second_field(F.col("line"), fields, SEPARATOR)
        ).alias("valid"),
    )
    return ParsedLines(parsed_df, lines.columns)


def parse_answers(lines: DataFrame) -> ParsedLines:
    """Parse a new user's ``item_id::rating`` lines."""
    fields = F.col("_fields")
    parsed_df = _with_fields(lines, 2).select(
        *lines.columns,
        parse_integer(F.get(fields, 0)).alias("item_id"),
        parse_decimal(F.get(fields, 1)).alias("rating"),
    )
    return ParsedLines(
        parsed_df.withColumn("valid", all_not_null("item_id", "rating")), lines.columns
    )


def get_latest_titles(movies: DataFrame) -> DataFrame:
    """Deduplicate parsed movies by ``item_id``, keeping the title with the highest ``line_no``."""
    return movies.groupBy("item_id").agg(
        F.max(F.struct("line_no", "title"))["title"].alias("title")
    )


def _with_fields(lines: DataFrame, n_fields: int) -> DataFrame:
    return lines.withColumn("_fields", split_fields(F.col("line"), SEPARATOR, n_fields))
