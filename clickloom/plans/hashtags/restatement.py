"""Restatement of published hashtag windows from the archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.times import utc_stamp
from clickloom.operators.ranking import number_rows_per_group
from clickloom.operators.skew import lookup_join
from clickloom.plans.hashtags.archive import recount_windows
from clickloom.plans.hashtags.slides import SlideFileWriter
from clickloom.storage.folders import create_run_folder
from clickloom.storage.keyed_table import KeyedTable
from clickloom.storage.outputs import write_table
from clickloom.storage.scratch import Snapshot, materialize
from clickloom.streaming.windows import CORRECTION_LABEL_PREFIX

_KEY_COLUMNS = ["window_start", "window_end", "tag"]


def restate_windows(
    statuses: DataFrame, table: KeyedTable, slide_writer: SlideFileWriter
) -> DataFrame:
    """Recompute window counts from all ``statuses``, update the stored counts and slides, and return the corrections.

    Each correction is an ``insert``, ``update`` or ``delete`` with the old and new counts and the tag's old position in
    its slide. Corrections are also written to a new folder under ``corrections``. If nothing differs, nothing is
    written. The counts are upserted last, so a rerun recovers from a partial failure.
    """
    spark = table.spark
    old_n = F.col("old_n")
    new_n = F.col("new_n")
    ranked = number_rows_per_group(table.read(), "window_start", slide_writer.order)
    stored = ranked.withColumnsRenamed({"n": "old_n", "position": "old_position"})
    recomputed = materialize(recount_windows(statuses))
    joined = stored.join(
        recomputed.withColumnRenamed("n", "new_n"), _KEY_COLUMNS, "full"
    ).fillna(0, ["old_n", "new_n"])
    change_type = (
        F.when(old_n == 0, "insert")
        .when(new_n == 0, "delete")
        .otherwise("update")
        .alias("change")
    )
    diff = Snapshot(
        joined.filter(old_n != new_n).select(
            *_KEY_COLUMNS, change_type, old_n, new_n, "old_position"
        )
    )
    if not diff.count:
        return diff.rows

    folder = create_run_folder(spark, f"{slide_writer.folder}/corrections")
    corrections = write_table(diff.rows, f"{folder}/rows")
    changed_windows = materialize(
        corrections.select("window_start", "window_end").distinct()
    )
    restated = lookup_join(
        recomputed, changed_windows.select("window_start"), "window_start", "left_semi"
    )
    empty_windows = changed_windows.join(
        recomputed.select("window_start").distinct(), "window_start", "left_anti"
    )
    partition_names = empty_windows.select(
        F.concat(F.lit("window_end="), utc_stamp(F.col("window_end")))
    )
    label = CORRECTION_LABEL_PREFIX + folder.rpartition("/")[2]
    slide_writer(restated, label)
    slide_writer.withdraw(
        spark, (row[0] for row in partition_names.toLocalIterator()), label
    )
    table.upsert(restated, deleted=empty_windows)
    return corrections
