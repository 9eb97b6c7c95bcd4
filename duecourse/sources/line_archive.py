"""Restore CSV exports from a table of archived lines and map restored lines back to their ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecourse.operators.grouping import filter_by_keys
from duecourse.operators.skew import lookup_join
from duecourse.schema import CSV_LINES
from duecourse.sources.text_lines import read_lines
from duecourse.storage.folder import Folder
from duecourse.storage.scratch import materialize


class LineArchive:
    """A table of archived CSV lines with the ``CSV_LINES`` schema.

    A file longer than ``piece_lines`` is restored in chunks, each with a copy of the header, to
    limit the number of lines a single task has to write.
    """

    def __init__(self, lines_df: DataFrame, piece_lines: int = 100_000):
        self._lines = lines_df.withColumn(
            "part", F.expr(f"greatest(line_no - 2, 0) div {piece_lines}")
        ).withColumn("piece", F.concat_ws("-", F.md5("file_name"), "part"))

    def restore(self, folder: Folder, delivery: Column | None = None) -> Folder:
        """Write the CSV files, optionally partitioned into ``delivery=<value>`` subfolders."""
        headers_df = self._lines.filter(F.col("line_no") == 1).select(*CSV_LINES)
        extra_chunks_df = (
            self._lines.filter(F.col("part") > 0)
            .select("file_name", "part", "piece")
            .distinct()
        )
        output_df = self._lines.unionByName(
            headers_df.join(extra_chunks_df, "file_name")
        )
        partition_cols = ["piece"]
        if delivery is not None:
            output_df = output_df.withColumn("delivery", delivery)
            partition_cols = ["delivery", "piece"]
        writer = (
            output_df.repartition(*partition_cols)
            .sortWithinPartitions(*partition_cols, "line_no", "line_id")
            .select(*partition_cols, "line_text")
            .write.option("maxRecordsPerFile", 0)
            .partitionBy(*partition_cols)
        )
        return folder.create_once(lambda staging: writer.text(staging.path))

    def identify(self, restored_df: DataFrame) -> DataFrame:
        """Attach the archived id, file name and line number to the lines of some restored files."""
        lines_df = _assign_chunks(restored_df)
        return _identify(
            lines_df,
            filter_by_keys(self._lines, lines_df.filter("place = 1"), ["piece"]),
        )

    def through_files(self, folder: Folder) -> DataFrame:
        """Round-trip the archive: restore the files, then read their lines back."""
        restored_df = read_lines(folder.spark, self.restore(folder).pattern)
        return _identify(_assign_chunks(restored_df), self._lines)


def _assign_chunks(restored_df: DataFrame) -> DataFrame:
    chunk_id = F.substring_index(F.substring_index("file_name", "/piece=", -1), "/", 1)
    return restored_df.select(
        chunk_id.alias("piece"), F.col("line_no").alias("place"), "line_text"
    )


def _identify(lines_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Recover the archived id, file name and line number of each restored line.

    If a chunk's ids and line numbers are both contiguous, they are derived from the line's offset.
    Only lines in the remaining chunks are shuffled to join with their archived rows.
    """
    chunk_stats_df = materialize(
        archive_df.groupBy("piece", "file_name").agg(
            F.expr("min(line_id) AS first_id"),
            F.expr("min(line_no) AS first_no"),
            F.expr("if(min(part) > 0, 2, 1) AS first_place"),
            F.expr(
                "min(line_id - line_no) = max(line_id - line_no)"
                " AND count(*) = max(line_no) - min(line_no) + 1 AS gapless"
            ),
        )
    )
    contiguous_lines_df = (
        lookup_join(lines_df, chunk_stats_df.filter("gapless"), ["piece"], "inner")
        .filter("place >= first_place")
        .withColumn("line_id", F.expr("first_id + (place - first_place)"))
        .withColumn("line_no", F.expr("first_no + (place - first_place)"))
        .select(*CSV_LINES)
    )
    gapped_chunks_df = chunk_stats_df.filter("NOT gapless").select(
        "piece", "first_place"
    )
    if gapped_chunks_df.isEmpty():
        return contiguous_lines_df
    chunk_window = Window.partitionBy("piece").orderBy("line_no", "line_id")
    index_df = lookup_join(
        archive_df.drop("line_text"), gapped_chunks_df, ["piece"], "inner"
    ).withColumn("place", F.row_number().over(chunk_window) + F.col("first_place") - 1)
    gapped_lines_df = lookup_join(lines_df, gapped_chunks_df, ["piece"], "left_semi")
    return contiguous_lines_df.union(
        gapped_lines_df.join(index_df.hint("merge"), ["piece", "place"]).select(
            *CSV_LINES
        )
    )
