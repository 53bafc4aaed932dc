"""Which letter code each numeric airport code stands for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import ROUTE_KEYS
from contrail.session import checkpoint_dir

#: Times that matches are sought again from the matches found so far.
ROUNDS = 4


def is_numeric(code: str) -> Column:
    """Whether the code is one of exactly five digits."""
    return F.col(code).rlike(r"\A[0-9]{5}\z")


def airport_code_matches(flights: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(numeric_code, iata_code, n_flights): each numeric code with the letter code of the same airport.

    n_flights counts the rows that use the numeric code at either end. iata_code is NULL
    where nothing tells the airport; no letter code is given twice.

    Both kinds of codes name the same airports, so flights of the same distances leave
    and reach them. At first, codes are compared by their shares of flights over each
    distance. From then on a flight only counts for a pair of codes if its other end
    is matched too, and leads there over the same distance. Codes match that are each
    other's best. All rounds work on the sums by route and distance.
    """
    checkpoint_dir(flights.sparkSession)
    routes = flights.groupBy(*ROUTE_KEYS, "DISTANCE").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    codes = F.array_distinct(F.array(*ROUTE_KEYS))
    used = routes.select(F.explode(codes).alias("numeric_code"), "n").where(is_numeric("numeric_code"))
    used = used.groupBy("numeric_code").agg(F.sum("n").alias("n_flights"))

    ends = [F.struct(F.col(a).alias("code"), F.col(b).alias("other")) for a, b in (ROUTE_KEYS, ROUTE_KEYS[::-1])]
    sides = routes.dropna().select(F.inline(F.array(*ends)), F.col("DISTANCE").alias("distance"), "n")
    of_code = Window.partitionBy("code")
    sides = sides.groupBy("code", "other", "distance").agg(F.sum("n").alias("n"))
    sides = sides.withColumn("share", F.col("n") / F.sum("n").over(of_code)).checkpoint()
    numeric = sides.where(is_numeric("code") & is_numeric("other"))
    letters = sides.where(~is_numeric("code") & ~is_numeric("other"))

    def best_pairs(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
        """(numeric_code, iata_code) of codes that have more in common with each other than with any other."""
        common = a.join(b.withColumnsRenamed({"code": "iata_code", "share": "other_share"}), keys)
        score = F.sum(F.least("share", "other_share")).alias("score")
        common = common.groupBy(F.col("code").alias("numeric_code"), "iata_code").agg(score)
        for one, two in (("numeric_code", "iata_code"), ("iata_code", "numeric_code")):
            order = Window.partitionBy(one).orderBy(F.desc("score"), two)
            common = common.withColumn(f"rank_of_{two}", F.row_number().over(order))
        return common.where("rank_of_iata_code = 1 AND rank_of_numeric_code = 1").select("numeric_code", "iata_code").checkpoint()

    def by_distance(side: DataFrame) -> DataFrame:
        return side.groupBy("code", "distance").agg(F.sum("share").alias("share"))

    matches = best_pairs(by_distance(numeric), by_distance(letters), ["distance"])
    for _ in range(rounds):
        known = matches.select(F.col("numeric_code").alias("other"), F.col("iata_code").alias("to"))
        matches = best_pairs(
            numeric.join(known, "other").select("code", "to", "distance", "share"),
            letters.select("code", F.col("other").alias("to"), "distance", "share"),
            ["to", "distance"],
        )
    return used.join(matches, "numeric_code", "left").select("numeric_code", "iata_code", "n_flights")


def unify_airport_codes(flights: DataFrame, matches: DataFrame) -> DataFrame:
    """The flights with every matched numeric code replaced by its letter code.

    There are at most 100,000 codes of five digits, so the matches fit every task.
    """
    known = matches.where("iata_code IS NOT NULL").select("numeric_code", "iata_code")
    for key in ROUTE_KEYS:
        code = F.broadcast(known.withColumnsRenamed({"numeric_code": f"_{key}", "iata_code": f"_{key}_letters"}))
        joined = flights.join(code, F.col(key) == F.col(f"_{key}"), "left")
        flights = joined.withColumn(key, F.coalesce(f"_{key}_letters", key)).drop(*code.columns)
    return flights
