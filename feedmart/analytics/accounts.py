"""Entity resolution for account names."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.dates import utc_midnight
from feedmart.operators.components import connected_components
from feedmart.operators.frames import union_all
from feedmart.operators.joins import salted_join
from feedmart.sources.scratch import materialize
from feedmart.sources.tables import SOURCES, RawTables


def renamed_accounts(raw: RawTables) -> DataFrame:
    """Map each account name to its alias group: all names connected through exports of the same content.

    `group_name` is the lexicographically smallest name; `current_name` is the most recently loaded.
    """
    content_keys = ["content_id", "platform"]
    raw_names = union_all(
        raw[source.name].select(
            F.lit(source.platform).alias("platform"),
            source.typed(source.key).alias("content_id"),
            source.typed(source.account_column).alias("account_name"),
            "loaded_at",
        )
        for source in SOURCES
        if source.account_column
    )
    content_accounts = materialize(
        raw_names.dropna()
        .groupBy(*content_keys, "account_name")
        .agg(F.max("loaded_at").alias("loaded_at"))
    )
    # Linking each name to the minimum name per content item gives the same components as linking all pairs.
    hubs = (
        content_accounts.groupBy(*content_keys)
        .agg(F.min("account_name").alias("hub"), F.count("*").alias("names"))
        .filter(F.col("names") > 1)
    )
    edges = salted_join(
        content_accounts, hubs, content_keys, spread_by=["account_name"]
    )
    components = connected_components(edges, "account_name", "hub")

    aliases = materialize(
        content_accounts.groupBy("account_name")
        .agg(F.max("loaded_at").alias("loaded_at"))
        .join(components, F.col("account_name") == F.col("node"), "left")
        .select(
            "account_name",
            F.coalesce("component", "account_name").alias("group_name"),
            "loaded_at",
        )
    )
    recency_sort_key = F.struct(-F.unix_micros("loaded_at"), "account_name")
    groups = aliases.groupBy("group_name").agg(
        F.count("*").alias("group_size"),
        F.min_by("account_name", recency_sort_key).alias("current_name"),
    )
    return salted_join(
        aliases, groups, ["group_name"], spread_by=["account_name"]
    ).drop("loaded_at")


def get_account_aliases(groups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the `renamed_accounts` rows whose group contains any `account_name` in `accounts`."""
    return groups.join(
        groups.join(accounts, "account_name", "semi").select("group_name"),
        "group_name",
        "semi",
    )


def find_inactive_accounts(
    groups: DataFrame, content: DataFrame, since: date
) -> DataFrame:
    """Return the `renamed_accounts` rows whose group has published nothing on or after `since` (UTC)."""
    active_accounts = (
        content.filter(F.col("published_at") >= utc_midnight(since))
        .select("account_name")
        .distinct()
    )
    return groups.join(
        get_account_aliases(groups, active_accounts), "account_name", "anti"
    )


def apply_current_account_names(content: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each account name in `content` with the current name of its `renamed_accounts` group."""
    renames = groups.filter(F.col("account_name") != F.col("current_name")).select(
        "account_name", "current_name"
    )
    joined = salted_join(
        content, renames, ["account_name"], spread_by=["content_id"], how="left"
    )
    return joined.withColumn(
        "account_name", F.coalesce("current_name", "account_name")
    ).drop("current_name")
