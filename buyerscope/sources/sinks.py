"""Output writers. Each table is written to its own subfolder, leaving the rest of the output folder untouched."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from buyerscope.sources.files import join_path
from buyerscope.sources.tables import create_small_table

log = logging.getLogger(__name__)

# The CSV options preserve quotes, line breaks and surrounding whitespace, and distinguish empty strings from nulls.
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "escape": '"',
        "quoteAll": "true",
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    },
}


def write_table(
    df: DataFrame,
    folder: str,
    name: str,
    *,
    file_format: str = "parquet",
    partition_by: str | None = None,
    keep_other_partitions: bool = False,
) -> DataFrame:
    """Write ``df`` to ``folder/name``, overwriting any existing or partial output, and return the table read back.

    ``keep_other_partitions`` enables dynamic partition overwrite: only the partitions present in ``df`` are replaced.
    """
    path = join_path(folder, name)
    options = _FORMAT_OPTIONS[file_format]
    writer = df.write.options(
        partitionOverwriteMode="dynamic" if keep_other_partitions else "static",
        **options,
    )
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.save(path, format=file_format, mode="overwrite", partitionBy=partition_by)
    log.info("wrote %s", path)
    written_df = df.sparkSession.read.load(
        path, format=file_format, schema=df.schema, **options
    )
    return written_df.selectExpr(*df.columns) if partition_by else written_df


def write_text_report(lines_df: DataFrame, folder: str, name: str, title: str) -> None:
    """Write a title and then one ``report_line`` per ``cluster``, in cluster order, as a single text file."""
    title_df = create_small_table(
        lines_df.sparkSession, [(-1, title)], "cluster int, report_line string"
    )
    report_df = (
        title_df.unionByName(lines_df).repartition(1).sortWithinPartitions("cluster")
    )
    path = join_path(folder, name)
    report_df.select("report_line").write.mode("overwrite").text(path)
    log.info("wrote %s", path)
