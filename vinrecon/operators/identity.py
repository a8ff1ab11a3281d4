"""Customer identity: group codes that are the same party, and predict a missing person type.

Clusters are the connected components of a graph whose nodes are customer codes, linked when
their rows share an id (number and type), a normalised e-mail or a ten-digit mobile. A shared
value links its codes in a star, never in all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import clean_mobile
from .components import connected_components
from .skew import DEFAULT_SALTS


def identity_keys(customers: DataFrame) -> DataFrame:
    """(customer_code, key) for every linking value of a customer row."""
    email = F.lower(F.trim(F.col("email")))
    mobile = clean_mobile("mobile")
    keys = F.array_compact(F.array(
        F.concat(F.lit("id:"), F.col("id_type").cast("string"), F.lit(":"), F.col("customer_id")),
        F.when(email.contains("@"), F.concat(F.lit("mail:"), email)),
        F.when(F.length(mobile) == 10, F.concat(F.lit("tel:"), mobile)),
    ))
    return customers.select("customer_code", F.explode(keys).alias("key")).distinct()


def star_edges(keys: DataFrame, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Edges that connect all codes sharing a key, at most two for each of its codes.

    The codes of a key are dealt into ``salts`` parts. Each links to the smallest code of its part,
    and the parts' smallest codes link to the smallest of all, so that a value shared by a large
    share of customers never meets in one task.
    """
    dealt = keys.withColumn("part", F.pmod(F.xxhash64("customer_code"), F.lit(salts)))
    parts = dealt.groupBy("key", "part").agg(F.min("customer_code").alias("low"))
    anchors = parts.groupBy("key").agg(F.min("low").alias("anchor"))
    within = dealt.join(parts, ["key", "part"]).select(F.col("customer_code").alias("src"), F.col("low").alias("dst"))
    across = parts.join(anchors, "key").select(F.col("low").alias("src"), F.col("anchor").alias("dst"))
    return within.unionByName(across)


def identity_clusters(customers: DataFrame) -> DataFrame:
    """(customer_code, cluster_id): the smallest customer code of the code's connected group."""
    nodes = customers.select(F.col("customer_code").alias("node"))
    comps = connected_components(nodes, star_edges(identity_keys(customers)))
    return comps.select(F.col("node").alias("customer_code"), F.col("component").alias("cluster_id"))


def name_text(name: Column | str = "name", surname: Column | str = "surname") -> Column:
    """The text a person-type model reads: name and surname, with a marker for a blank surname."""
    n = F.coalesce(F.col(name) if isinstance(name, str) else name, F.lit(""))
    s = F.coalesce(F.col(surname) if isinstance(surname, str) else surname, F.lit(""))
    blank = F.when(F.regexp_replace(s, r"[\s.]", "") == "", F.lit(" nosurname")).otherwise(F.lit(""))
    return F.lower(F.concat(n, F.lit(" "), s, blank))
