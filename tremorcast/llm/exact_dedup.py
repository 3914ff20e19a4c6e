"""Exact deduplication with skew-safe aggregation, using only DataFrame operations.

Duplicates are aggregated in three stages. Each groups by the full content as well as its digest,
so a hash collision can never merge different texts:

1. *Locally.* A partial aggregate leaves one row per text and input partition before the shuffle.
2. *By salted digest.* A frequent digest gets one salt per few input partitions, which spreads its
   rows over many tasks. Any other digest forms a single group, whose result is already final.
3. *Globally.* The per-salt results of each digest are merged. Only their text is shuffled twice.

Frequent digests are detected from a sample, which affects the partitioning but never the result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorcast.llm.documents import ascii_lower, filter_kept_rows, clean_text
from tremorcast.sources.scratch import checkpoint

Normaliser = Callable[[Column], Column]

_SAMPLED_SHARE = 0.01
# Caps the broadcast size. Less frequent digests have too few rows to need salting.
_MOST_SALTED_DIGESTS = 65_536
_PARTITIONS_PER_SALT = 4


def find_exact_duplicates(
    documents: DataFrame,
    normalise: Normaliser = ascii_lower,
    keep_largest_id: bool = True,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Texts are compared after applying `normalise`, with null treated as empty. Exactly one row per
    duplicate group is `kept`, even if several share an id. A null id sorts lowest.
    """
    groups = checkpoint(_build_salted_groups(documents, normalise, keep_largest_id))
    salted_groups = groups.filter(F.isnotnull("salt"))
    keep_agg = F.max if keep_largest_id else F.min
    merged_groups = (
        salted_groups.groupBy("digest", "content")
        .agg(
            keep_agg("winner").alias("winner"),
            F.sum("size").alias("size"),
            F.collect_list("group").alias("groups"),
        )
        .select(F.explode("groups").alias("group"), "winner", "size")
    )
    final_groups = (
        groups.filter(F.isnull("salt"))
        .drop("salt", "content")
        .unionByName(
            salted_groups.select("group", "digest", "members").join(
                merged_groups, "group"
            )
        )
    )
    return final_groups.select(
        "*", F.posexplode("members").alias("place", "member")
    ).select(
        "member.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        ((F.col("place") == 0) & (F.col("group") == F.col("winner.group"))).alias(
            "kept"
        ),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame,
    normalise: Normaliser = ascii_lower,
    keep_largest_id: bool = True,
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all their columns."""
    kept_digest = F.when(F.col("kept"), F.col("text_sha256")).alias("kept_mark")
    decisions = find_exact_duplicates(documents, normalise, keep_largest_id).select(
        "doc_id", kept_digest
    )
    return filter_kept_rows(documents, decisions, _digest(normalise(clean_text())))


def _digest(content: Column) -> Column:
    return F.sha2(content, 256)


def _build_salted_groups(
    documents: DataFrame, normalise: Normaliser, keep_largest_id: bool
) -> DataFrame:
    """Run stages 1 and 2, returning one row with a unique `group` id per text and salt.

    `members` is sorted so that the id to keep comes first.
    """

    def with_digest(df: DataFrame) -> DataFrame:
        normalised = df.select("doc_id", normalise(clean_text()).alias("content"))
        return normalised.withColumn("digest", _digest(F.col("content")))

    frequent_digests = (
        with_digest(documents.sample(fraction=_SAMPLED_SHARE, seed=0))
        .groupBy("digest")
        .count()
        .filter(F.col("count") > 1)
        .orderBy(F.desc("count"), "digest")
        .limit(_MOST_SALTED_DIGESTS)
    )
    salt = F.when(
        F.isnotnull("count"), F.floor(F.spark_partition_id() / _PARTITIONS_PER_SALT)
    )
    members = F.sort_array(F.collect_list(F.struct("doc_id")), asc=not keep_largest_id)
    return (
        with_digest(documents)
        .join(F.broadcast(frequent_digests), "digest", "left")
        .withColumn("salt", salt)
        .groupBy("digest", "salt", "content")
        .agg(members.alias("members"))
        .withColumn("group", F.monotonically_increasing_id())
        .withColumns(
            {
                "content": F.when(F.isnotnull("salt"), F.col("content")),
                "winner": F.struct(
                    F.col("members")[0]["doc_id"].alias("doc_id"), "group"
                ),
                "size": F.size("members").cast("long"),
            }
        )
    )
