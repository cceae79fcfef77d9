"""City names that look like misspellings of a much more common one.

Names within a small edit distance are found without comparing all of them.
If a name is cut into three parts, two edits leave one part whole, at most two
characters from its place.  So names are listed by their parts, and looked up
by the substrings that could be such a part; only names that meet are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.plans.profiling import city_key
from starloom.session import staged_columns

#: Edits that a misspelling has at most.
EDITS = 2
#: A right name has at least so many times the customers.
TIMES = 10


def folded_places(dim_customer: DataFrame) -> DataFrame:
    """``state``, ``city`` (both folded) and ``customers``; places without a city are left out."""
    spelled = dim_customer.where(F.col("customer_city").isNotNull()).groupBy("customer_state", "customer_city").agg(
        F.count(F.lit(1)).alias("customers")
    )
    folded = spelled.select(city_key("customer_state").alias("state"), city_key("customer_city").alias("city"), "customers")
    return folded.where(F.col("city") != "").groupBy("state", "city").agg(F.sum("customers").alias("customers"))


def _part(length: Column, k: int) -> tuple[Column, Column]:
    """First character (from 1) and size of part ``k`` of a name; sizes differ by one at most."""
    start = F.floor(length * k / (EDITS + 1))
    return (start + 1).cast("int"), (F.floor(length * (k + 1) / (EDITS + 1)) - start).cast("int")


def _keys(length: Column, k: int, size: Column, places: Column) -> Column:
    """What two close names have in common: a length, a part's number, and its text, for each place in ``city``."""
    key = lambda at: F.struct(length.alias("length"), F.lit(k).alias("k"), F.substr("city", at, size).alias("part"))
    return F.transform(places, key)


def close_names(names: DataFrame, common: DataFrame) -> DataFrame:
    """Pairs of a name in ``names`` and another in ``common``, in one group and at most EDITS apart.

    Both have ``state`` (the group, NULL equal to NULL), ``city`` and others, which
    come as structs ``a`` and ``b``; ``distance`` counts characters to insert,
    delete or replace.
    """
    listed, wanted = [], []
    for k in range(EDITS + 1):
        start, size = _part(F.length("city"), k)
        listed.append(_keys(F.length("city"), k, size, F.array(start)))
        for more in range(-EDITS, EDITS + 1):  # the other name's length
            length = F.greatest(F.length("city") + more, F.lit(0))
            start, size = _part(length, k)
            around = F.sequence(F.greatest(start - EDITS, F.lit(1)), start + EDITS)
            wanted.append(_keys(length, k, size, around))
    group = F.coalesce(F.concat(F.lit("="), F.col("state")), F.lit("")).alias("group")
    whole = lambda rows: F.struct(*rows.columns)
    index = common.select(group, whole(common).alias("b"), F.explode(F.flatten(F.array(*listed))).alias("key"))
    asked = names.select(group, whole(names).alias("a"), F.explode(F.array_distinct(F.flatten(F.array(*wanted)))).alias("key"))
    met = asked.join(index, ["group", "key"]).where(F.col("a.city") != F.col("b.city")).select("a", "b").distinct()
    distance = F.levenshtein("a.city", "b.city", EDITS)  # -1 beyond it
    return met.withColumn("distance", distance).where(F.col("distance") > 0)


def misspelt_city_names(dim_customer: DataFrame) -> DataFrame:
    """Cities with a similar one of their state that has at least TIMES their customers.

    ``suggestion`` is the nearest of these, then the one with most customers, then
    the first in code-point order.
    """
    places = staged_columns(folded_places(dim_customer))
    # A right name has TIMES customers at least.
    near = close_names(places, places.where(F.col("customers") >= TIMES)).where(F.col("b.customers") >= TIMES * F.col("a.customers"))
    best = F.min(F.struct("distance", (-F.col("b.customers")).alias("rank"), F.col("b.city").alias("suggestion"))).alias("best")
    found = near.groupBy("a").agg(best)
    return found.select("a.state", "a.city", "a.customers", "best.suggestion", "best.distance")
