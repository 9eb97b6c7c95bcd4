"""Per-file audits of how the cells of a CSV export were parsed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecourse.functions.parsing import date_form, parse_time, get_type_parser
from duecourse.functions.values import with_columns_evaluated_once
from duecourse.sources.csv_export import CsvExport


def audit_date_forms(export: CsvExport, column: str) -> DataFrame:
    """Report the cell count and time range of a timestamp column per file and date format.

    ``ambiguous`` counts month-first cells that would parse to a different valid date as day-first.
    If the file also contains day-first cells, these are probably being parsed incorrectly.
    """
    text = F.col("text")
    date_format = F.col("date_form")
    time = F.col("time")
    detected_format = F.when(text.isNull(), "missing").otherwise(
        date_form(text, export.date_forms)
    )
    parsed_cols = {
        "date_form": F.coalesce(detected_format, F.lit("unreadable")),
        "time": parse_time(text, export.date_forms),
    }
    is_ambiguous = (F.dayofmonth(time) <= 12) & (F.dayofmonth(time) != F.month(time))
    valid_lines = export.lines.filter(F.col("reason").isNull())
    return (
        with_columns_evaluated_once(
            valid_lines.withColumn("text", export.texts([column])[0]), parsed_cols
        )
        .groupBy("file_name", "date_form")
        .agg(
            F.count("*").alias("cells"),
            F.count_if((date_format == "month_first") & is_ambiguous).alias(
                "ambiguous"
            ),
            F.min(time).alias("earliest"),
            F.max(time).alias("latest"),
        )
    )


def audit_cells(export: CsvExport) -> DataFrame:
    """Count missing and unparseable values (both loaded as null) per file and declared column."""
    fields_by_type = export.fields_by_type()
    names = [name for group in fields_by_type.values() for name in group]

    def check_parseable(dtype: str) -> Column:
        """Return one flag per field of this type: whether its cell parses, or null if missing."""
        texts = export.texts(fields_by_type[dtype])
        parse = get_type_parser(dtype, export.date_forms)
        return F.transform(
            texts, lambda text: F.when(text.isNotNull(), parse(text).isNotNull())
        )

    def count_per_field(predicate: str) -> Column:
        counts = (
            f"count_if(loaded AND readable[{index}] {predicate})"
            for index in range(len(names))
        )
        return F.expr(f"array({', '.join(counts)})")

    file_stats = (
        with_columns_evaluated_once(
            export.lines, {"readable": F.concat(*map(check_parseable, fields_by_type))}
        )
        .select("file_name", "readable", F.col("reason").isNull().alias("loaded"))
        .unionByName(export.files(), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count_if("loaded").alias("loaded_lines"),
            F.count_if(~F.col("loaded")).alias("quarantined_lines"),
            count_per_field("IS NULL").alias("missing"),
            count_per_field("IS FALSE").alias("unreadable"),
        )
    )
    return file_stats.select(
        "*", F.posexplode(F.lit(names)).alias("field", "column_name")
    ).select(
        "file_name",
        "column_name",
        "loaded_lines",
        "quarantined_lines",
        F.get("missing", "field").alias("missing_cells"),
        F.get("unreadable", "field").alias("unreadable_cells"),
    )
