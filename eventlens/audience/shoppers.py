"""Identity resolution: link app installs to shoppers through shared account logins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from eventlens.functions.events import has_event_name, all_not_null
from eventlens.functions.numbers import zero_if_null
from eventlens.functions.params import param
from eventlens.operators.components import connected_components
from eventlens.operators.joins import join_skewed
from eventlens.sources.workspace import materialize
from eventlens.vocabulary import LOGIN, SESSION_START, TIMESTAMP_COL, USER_COL


def sign_ins(events: DataFrame) -> DataFrame:
    """Return the distinct (user, `account`) pairs from login events."""
    logins = events.filter(has_event_name(LOGIN) & all_not_null(USER_COL))
    user_accounts = logins.select(USER_COL, param("account").alias("account"))
    return user_accounts.filter(col("account") != "").distinct()


def link_devices_to_shoppers(events: DataFrame) -> DataFrame:
    """Assign each user the minimum user ID in its connected component of shared accounts.

    An account's owner is its minimum user ID, and each of its users is linked to that owner. This
    gives one edge per (user, account) pair regardless of how many users share the account. Each
    account is counted once, under its owner.
    """
    user_accounts = materialize(sign_ins(events), "sign-ins")
    owners = user_accounts.groupBy("account").agg(F.min(USER_COL).alias("owner"))
    components = connected_components(
        join_skewed(user_accounts, owners, ["account"]), USER_COL, "owner"
    )
    account_counts = owners.groupBy(col("owner").alias(USER_COL)).agg(
        count("*").alias("accounts")
    )

    users = materialize(
        events.filter(all_not_null(USER_COL))
        .groupBy(USER_COL)
        .agg(
            F.min(when(has_event_name(SESSION_START), col(TIMESTAMP_COL))).alias(
                "first_session"
            )
        )
        .join(account_counts, USER_COL, "left")
        .join(components.withColumnRenamed("node", USER_COL), USER_COL, "left")
        .select(
            USER_COL,
            coalesce("root", USER_COL).alias("shopper_id"),
            "accounts",
            "first_session",
        ),
        "devices",
    )
    shoppers = users.groupBy("shopper_id").agg(
        count("*").alias("devices"),
        zero_if_null(F.sum("accounts")).alias("accounts"),
        F.min("first_session").alias("first_session"),
    )
    return join_skewed(users.select(USER_COL, "shopper_id"), shoppers, ["shopper_id"])
