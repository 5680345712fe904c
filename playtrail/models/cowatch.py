"""Find nearest neighbours and connected groups of movies by audience overlap.

Overlap counts are exact and include every user. Regular users' movies are paired by a self-join,
at a bounded cost per view. That join would be quadratic for heavy users, such as shared accounts
or crawlers, that have watched much of the catalog. Heavy users, however many there are, instead
only generate candidate pairs, whose overlaps are then counted exactly using bitmaps.

Heavy users are ordered by ascending movie count. A tail is a suffix of a movie's heavy users in
that order. If two movies share only heavy users, their overlap lies within the tails that start
at their first common user. This allows two lossless ways to prune candidates:

- Skip tails that are too short to reach the movie's similarity threshold. This is prefix, size
  and position filtering (Xiao, Wang, Lin and Yu, 2008).
- Among movies with identical tails, those with the smallest audiences are the best matches for
  any other movie, so keep only a few of them as representatives.

The cost is still quadratic when many heavy users each watch a large, unrelated part of the
catalog that few others watch, since nearly all pairs then have about the same similarity.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from playtrail.operators.graph import connected_components
from playtrail.operators.grouping import last_per_key, union_by_name, top_per_key
from playtrail.operators.joins import lookup
from playtrail.operators.ordered import RowNumber, RunningSum, with_row_number, scan
from playtrail.schemas import USER_MOVIE_KEY
from playtrail.session import get_shuffle_partitions
from playtrail.sources.dataset import read_input
from playtrail.sources.scratch import materialize

# Require two shared viewers to relate movies, since one may be a coincidence.
MIN_COMMON_VIEWERS = 2
# Users with more movies than this are heavy users. This affects performance only, not results.
HEAVY_USER_MOVIE_THRESHOLD = 256

# Target movies per tile, a salt bucket that spreads one heavy user's movies across tasks.
_MOVIES_PER_TILE = 256
# Tolerance on floating-point bounds, so that rounding errors never prune a tie.
_FLOAT_TOLERANCE = 1e-9


class AudienceIndex:
    """An index of each movie's viewers for computing audience overlaps.

    The `movie` and `partner` columns are structs of `viewers` and `movie_id`, sorted in that order.
    An overlap row holds two related movies, `low` < `high`, and their `common_viewers` count.
    """

    def __init__(
        self, events: DataFrame, wide_account_movies: int = HEAVY_USER_MOVIE_THRESHOLD
    ):
        views = materialize(events.select(*USER_MOVIE_KEY).distinct(), "views")
        movies = views.groupBy("movie_id").agg(count("*").alias("viewers"))
        self.movies = materialize(movies, "audiences")
        heavy_users = (
            views.groupBy("user_id").count().filter(col("count") > wide_account_movies)
        )
        heavy_users = materialize(
            heavy_users.select("user_id", (-col("count")).alias("narrowness")), "wide"
        )
        ranked_users = with_row_number(
            heavy_users, ["narrowness", "user_id"], "account"
        )

        eligible_movies = self.movies.filter(col("viewers") >= MIN_COMMON_VIEWERS)
        views = lookup(
            lookup(views, eligible_movies, ["movie_id"], "inner"),
            ranked_users,
            ["user_id"],
        )
        movie = struct("viewers", "movie_id").alias("movie")
        views = materialize(
            views.select("user_id", "account", movie), "relatable-views"
        )
        self._ordinary = views.filter(isnull("account")).select("user_id", "movie")
        heavy_user_views = views.filter(isnotnull("account")).select("account", "movie")
        self._tails = materialize(_tails(heavy_user_views), "tails")
        bits = bit_or(expr("shiftleft(1L, int(account % 64))")).alias("bits")
        bitmaps = heavy_user_views.groupBy(
            "movie", shiftright("account", 6).alias("word")
        ).agg(bits)
        self._bitmaps = materialize(bitmaps, "bitmaps")

    def links(self, min_similarity: Fraction) -> DataFrame:
        """Return overlaps with a similarity of at least `min_similarity`.

        Some qualifying pairs may be omitted, but the connected components are preserved.
        """
        tails = self._tails.withColumn("floor", lit(float(min_similarity)))
        candidates = self._propose(tails, stand_ins=1, both_ways=False)
        scaled_overlap = col("common_viewers") * min_similarity.denominator
        overlaps = self._count(union_by_name([self._shared_views(), candidates]))
        return overlaps.filter(
            scaled_overlap >= _union_viewer_count() * min_similarity.numerator
        )

    def nearest(self, top_k: int) -> DataFrame:
        """Return a superset of the overlaps between each movie and its `top_k` nearest neighbours.

        The first pass uses regular users and each movie's longest tail. The k-th highest
        similarity from that pass becomes the pruning threshold for the movie's shorter tails.
        """
        longest_tails = last_per_key(self._tails, ["movie"], ["length"]).withColumn(
            "floor", lit(0.0)
        )
        first_pass = self._count(
            union_by_name(
                [self._shared_views(), self._propose(longest_tails, top_k + 1)]
            )
        )
        first_pass = materialize(first_pass, "overlaps")

        thresholds = _top_similar_movies(first_pass, top_k).filter(
            col("place") == top_k
        )
        thresholds = materialize(
            thresholds.select("movie", col("similarity").alias("floor")), "floors"
        )
        shorter_tails = self._tails.join(
            longest_tails, ["movie", "account"], "left_anti"
        )
        candidates = self._propose(
            lookup(shorter_tails, thresholds, ["movie"]), top_k + 1
        )
        return union_by_name(
            [
                first_pass,
                self._count(candidates).join(first_pass, ["low", "high"], "left_anti"),
            ]
        )

    def _shared_views(self) -> DataFrame:
        """Return one row per movie pair and regular user who watched both."""
        # The self-join greatly expands its input, so partitions must not be coalesced by input size.
        views = self._ordinary.repartition(
            get_shuffle_partitions(self.movies.sparkSession), "user_id"
        )
        pairs = views.join(views.toDF("user_id", "partner"), "user_id")
        return pairs.filter(col("movie") < col("partner")).withColumn("views", lit(1))

    def _propose(
        self, tails: DataFrame, stand_ins: int, both_ways: bool = True
    ) -> DataFrame:
        """Generate candidate pairs whose similarity could reach the `floor` threshold.

        Tails are joined on `account` to at most `stand_ins` representative movies per signature.
        If `both_ways` is false, only pairs with `partner` < `movie` are returned.
        """
        representatives = top_per_key(
            self._tails, ["account", "signature"], ["movie"], stand_ins
        )
        representatives = representatives.select("account", "movie", "length").toDF(
            "account", "partner", "reach"
        )
        tile_counts = self._tails.groupBy("account").agg(
            ceil(count("*") / _MOVIES_PER_TILE).alias("of")
        )
        salt = pmod(xxhash64("movie"), col("of"))
        all_salts = explode(sequence(lit(0), col("of") - 1))
        left = lookup(tails, tile_counts, ["account"], "inner").withColumn("tile", salt)
        right = lookup(representatives, tile_counts, ["account"], "inner").withColumn(
            "tile", all_salts
        )

        max_overlap = least("length", "reach")
        max_similarity = max_overlap / (
            col("movie.viewers") + col("partner.viewers") - max_overlap
        )
        is_valid_pair = expr("partner != movie" if both_ways else "partner < movie")
        return (
            left.repartition(
                get_shuffle_partitions(tails.sparkSession), "account", "tile"
            )
            .join(right, ["account", "tile"])
            .filter(is_valid_pair & (max_similarity >= col("floor") - _FLOAT_TOLERANCE))
            .select("movie", "partner", lit(0).alias("views"))
        )

    def _count(self, pairs: DataFrame) -> DataFrame:
        """Count each pair's common viewers: regular users' `views` plus all shared heavy users."""
        pair_columns = ("movie", "partner")
        return (
            pairs.groupBy(
                least(*pair_columns).alias("low"), greatest(*pair_columns).alias("high")
            )
            .agg(F.sum("views").alias("views"))
            .join(self._bitmaps.toDF("low", "word", "low_bits"), "low", "left")
            .transform(
                lookup,
                self._bitmaps.toDF("high", "word", "high_bits"),
                ["high", "word"],
            )
            .withColumn("wide", zeroifnull(bit_count(expr("low_bits & high_bits"))))
            .groupBy("low", "high")
            .agg((F.max("views") + F.sum("wide")).alias("common_viewers"))
            .filter(col("common_viewers") >= MIN_COMMON_VIEWERS)
        )


def _tails(heavy_user_views: DataFrame) -> DataFrame:
    """Compute the `length` and 128-bit `signature` of a movie's tail starting at each `account`.

    Accounts are numbered by descending movie count, so a tail contains all of the movie's
    accounts up to and including the given number.
    """
    hashes = {
        name: xxhash64(lit(name), "account").cast("decimal(20)") for name in ("a", "b")
    }
    steps = {"length": RowNumber(), **{name: RunningSum(name) for name in hashes}}
    tails = scan(heavy_user_views.withColumns(hashes), ["movie"], ["account"], steps)
    eligible_tails = tails.filter(col("length") >= MIN_COMMON_VIEWERS)
    return eligible_tails.select(
        "account", "movie", "length", struct(*hashes).alias("signature")
    )


def _union_viewer_count() -> Column:
    return col("low.viewers") + col("high.viewers") - col("common_viewers")


def _top_similar_movies(overlaps: DataFrame, top_k: int) -> DataFrame:
    directed_pairs = array(
        struct(
            col("low").alias("movie"), col("high.movie_id").alias("similar_movie_id")
        ),
        struct(
            col("high").alias("movie"), col("low.movie_id").alias("similar_movie_id")
        ),
    )
    similarity = (col("common_viewers") / _union_viewer_count()).alias("similarity")
    pairs = overlaps.select(inline(directed_pairs), "common_viewers", similarity)
    order = [desc("similarity"), desc("common_viewers"), "similar_movie_id"]
    return top_per_key(pairs, ["movie"], order, top_k)


def similar_movies(audiences: AudienceIndex, top: int = 10) -> DataFrame:
    """Return each movie's `top` nearest neighbours by the Jaccard similarity of their audiences."""
    return _top_similar_movies(audiences.nearest(top), top).select(
        "movie.movie_id", "place", "similar_movie_id", "common_viewers", "similarity"
    )


def cowatch_groups(
    audiences: AudienceIndex, min_similarity: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Group movies into connected components of the audience similarity graph.

    Each `group_id` is the lowest movie ID in the group.
    """
    edges = audiences.links(min_similarity).select("low.movie_id", "high.movie_id")
    edges = edges.toDF("source", "target")
    nodes = audiences.movies.select(col("movie_id").alias("node"))
    components = materialize(connected_components(nodes, edges), "components")
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    labelled = lookup(components, groups, ["component"], "inner")
    return labelled.select(col("node").alias("movie_id"), "group_id", "group_size")


def run_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten "people who watched this also watched" recommendations per movie."""
    return similar_movies(AudienceIndex(read_input(spark, data_dir, "viewing_events")))


def run_cowatch_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series and other groups of movies watched by the same users."""
    return cowatch_groups(AudienceIndex(read_input(spark, data_dir, "viewing_events")))
