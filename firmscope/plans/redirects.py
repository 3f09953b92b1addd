"""Jobs that analyze the redirects logged by the fetch client."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.functions.urls import MAX_REDIRECTS, url_host
from firmscope.operators.graph import connected_components, resolve_chains
from firmscope.operators.groups import last_per_group, with_group_aggregates
from firmscope.sources.tables import read_table


def follow_redirects(
    spark: SparkSession, data_dir: str, max_hops: int = MAX_REDIRECTS
) -> DataFrame:
    """Resolve each redirect to its final URL using the latest hops, flagging chains over ``max_hops``."""
    hops = read_table(spark, data_dir, "redirect_hops")
    latest_hops = last_per_group(hops, ["from_url"], ["seen_at", "hop_id"], ["to_url"])
    chains = resolve_chains(
        latest_hops.select("from_url", "to_url").toDF("source", "target"), max_hops
    )
    outcome = F.when(F.col("end").isNotNull(), "resolved").otherwise(
        "too_many_redirects"
    )
    results = chains.select("source", outcome.alias("outcome"), "end", "n_hops")
    return results.withColumnsRenamed({"source": "from_url", "end": "final_url"})


def domain_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts connected by redirects to find aliases of the same company or parking service.

    Every redirect counts as an edge, regardless of age. Each component is labeled with its minimum host.
    """
    hops = read_table(spark, data_dir, "redirect_hops")
    edges = hops.select(
        url_host(F.col("from_url")).alias("node"),
        url_host(F.col("to_url")).alias("peer"),
    )
    hosts = connected_components(edges).toDF("host", "group_host")
    with_group_size = with_group_aggregates(
        hosts, ["group_host"], "host", group_size=F.count("*")
    )
    return with_group_size.select("host", "group_host", "group_size")
