"""Jobs that use only the input lists: cleaning, routing, exporting and auditing them before a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.functions.cells import is_missing, null_if_missing, written_cell
from firmscope.functions.csv_text import join_fields
from firmscope.functions.text import is_blank, strip
from firmscope.functions.urls import bare_domain, candidate_addresses, is_host_name
from firmscope.operators.groups import salted_lookup
from firmscope.operators.lists import prepare_list, clean_list, row_route, get_todo_rows
from firmscope.operators.ordered import add_row_index
from firmscope.record import UNKNOWN
from firmscope.sources.csv_files import read_csv_list, write_csv_list
from firmscope.sources.scratch import materialize, scratch_path
from firmscope.sources.store import BatchStore
from firmscope.sources.tables import LIST_NAMES, read_list


def repair_domain_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the domain list, converting missing-value markers to null and confidence to an integer."""
    return clean_list(read_list(spark, data_dir, "domain_list"))


def route_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each domain list row as ``done``, ``no_domain`` or ``todo``."""
    domain = null_if_missing(F.col("domain")).alias("domain")
    list_df = read_list(spark, data_dir, "domain_list")
    return list_df.select("row_id", domain, row_route().alias("route"))


def candidate_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crawl queue: four candidate URLs for each row that needs a lookup."""
    urls = F.posexplode(candidate_addresses(F.col("domain"))).alias("index", "url")
    queue = get_todo_rows(read_list(spark, data_dir, "domain_list")).select(
        "row_id", urls
    )
    return queue.select("row_id", (F.col("index") + 1).alias("attempt"), "url")


def export_list(list_df: DataFrame, output_path: str) -> DataFrame:
    """Write the cleaned list as CSV files that become the current version at ``output_path``.

    Returns each row's ``record_no`` and ``csv_record``, so a CSV line can be traced to its source row.
    """
    prepared = prepare_list(list_df)
    indexed = add_row_index(prepared, ["row_id"], "record_no")
    with BatchStore(list_df.sparkSession, output_path).new_version() as version_dir:
        write_csv_list(indexed.drop("row_id", "record_no"), version_dir)
    csv_fields = [written_cell(name) for name in prepared.columns if name != "row_id"]
    return indexed.select(
        "row_id", "record_no", join_fields(F.array(*csv_fields)).alias("csv_record")
    )


def export_list_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the domain list to CSV and return its records. Missing result text is written as ``nan``."""
    return export_list(
        read_list(spark, data_dir, "domain_list"), scratch_path(spark, "export")
    )


def reimport_list_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the domain list as the next run reads it after a CSV round trip, renumbered by position."""
    output_path = scratch_path(spark, "export")
    export_list(read_list(spark, data_dir, "domain_list"), output_path)
    return prepare_list(read_csv_list(spark, BatchStore(spark, output_path).current()))


def column_completeness(list_df: DataFrame) -> DataFrame:
    """Count the nulls, missing-value markers, blanks, Unknowns and real values in each string column."""
    string_columns = [
        name for name, data_type in list_df.dtypes if data_type == "string"
    ]
    counts = (
        list_df.unpivot([], string_columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add zero counts so every column is reported even when the list is empty.
    zero_counts = list_df.sparkSession.range(1).select(
        F.explode(F.lit(string_columns)), F.lit(None), F.lit(0)
    )

    value, kind = F.col("value"), F.col("kind")
    classified = counts.union(zero_counts).withColumn(
        "kind",
        F.when(value.isNull(), "null")
        .when(is_missing(value), "mark")
        .when(is_blank(value), "blank")
        .when(strip(value) == UNKNOWN, "unknown")
        .otherwise("value"),
    )
    return classified.groupBy("column_name").agg(
        *[
            F.sum(F.when(kind == name, F.col("count")).otherwise(0)).alias(f"n_{name}")
            for name in ("null", "mark", "blank", "unknown", "value")
        ],
        F.count_if(kind == "value").alias("n_distinct"),
        F.max(F.when(kind == "value", F.length(value))).alias("max_length"),
    )


def list_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the column completeness of both lists.

    Worth reviewing before paying for a run. ``n_distinct`` and ``max_length`` cover real values only.
    """
    first_report, second_report = (
        column_completeness(read_list(spark, data_dir, name)).select(
            F.lit(name).alias("list_name"), "*"
        )
        for name in LIST_NAMES
    )
    return first_report.union(second_report)


def audit_domain_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed domains, such as URLs or email addresses, with the bare domain to use instead.

    Domains are looked up as entered, so these waste calls. ``usable`` indicates whether the bare domain
    is a valid hostname, and ``clean_is_listed`` whether it already appears in a list.
    """
    first_list, second_list = (
        read_list(spark, data_dir, name).select("domain") for name in LIST_NAMES
    )
    domain = F.col("domain")
    clean_domain = F.col("clean_domain")
    domain_counts = (
        first_list.union(second_list)
        .filter(~is_missing(domain))
        .groupBy(domain)
        .count()
    )
    cleaned = domain_counts.withColumn("clean_domain", bare_domain(domain))
    cleaned = materialize(cleaned.withColumn("usable", is_host_name(clean_domain)))
    listed_domains = cleaned.select(
        domain.alias("clean_domain"), F.lit(True).alias("listed")
    )
    malformed = cleaned.filter((domain != clean_domain) | ~F.col("usable"))
    # Salt the join to avoid skew: all email addresses at one host normalize to the same join key.
    return salted_lookup(malformed, listed_domains, "clean_domain", "domain").select(
        domain,
        clean_domain,
        "usable",
        (F.col("listed").isNotNull() & (domain != clean_domain)).alias(
            "clean_is_listed"
        ),
        F.col("count").alias("n_rows"),
    )
