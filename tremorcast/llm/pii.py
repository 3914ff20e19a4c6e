"""Replace personal data and credentials throughout a corpus with consistent surrogates.

The first pass detects mentions. Each distinct entity then gets a candidate surrogate, which is
accepted only if it collides with neither a real entity in the corpus nor another surrogate;
rejected entities retry with a new candidate. An entity therefore has the same surrogate across
documents and spellings, and no two entities share one. The second pass rewrites only the documents
that contain mentions.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tremorcast.llm.documents import clean_text
from tremorcast.llm.entities import Mention, mentions_by_row
from tremorcast.llm.names import GIVEN_NAME_TO_GROUP
from tremorcast.llm.surrogates import generate_surrogate, format_surrogate
from tremorcast.operators.joins import skew_join
from tremorcast.sources.scratch import checkpoint, checkpoint_with_aggregates

_MAX_ATTEMPTS = 40
_MENTION_TYPE = pa.struct(
    {
        "text_key": pa.int64(),
        "kind": pa.string(),
        "value": pa.string(),
        "gender": pa.string(),
    }
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "stop": pa.int32()})
_REWRITTEN_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def pseudonymise(
    documents: DataFrame, key: bytes | None = None, spans: str = "spans"
) -> DataFrame:
    """Replace PII in `text` with surrogates and record their positions in the `spans` column.

    Covers names, e-mail and IP addresses, telephone, card, account and social security numbers,
    and credentials. Each span is `(kind, start, stop)`, as character offsets into the new text. All
    rows and columns are kept. Null texts and texts without PII are unchanged; identical texts get
    identical output regardless of id. An existing column with the name in `spans` is replaced.

    The same secret `key` gives the same surrogates across runs, except for rare collisions.
    If omitted, the key is derived from all the entities in the corpus.
    """
    keyed_docs = documents.select(
        F.struct("*").alias("row"),
        F.xxhash64("doc_id", "text").alias("text_key"),
        clean_text(),
    )
    mentions, num_mentions = checkpoint_with_aggregates(
        _extract_entities(keyed_docs), F.count("*")
    )
    entities = checkpoint(
        mentions.groupBy("kind", "value").agg(F.min("gender").alias("gender"))
    )
    surrogates = assign_surrogates(entities, key or _derive_key(entities))

    # The mention count bounds the entity count, and a pattern or digest bounds each one's length.
    replacements = (
        skew_join(
            mentions,
            surrogates,
            ["kind", "value"],
            spread_by=["text_key"],
            table_rows=num_mentions,
        )
        .groupBy("text_key")
        .agg(
            F.collect_set(F.struct("kind", "value", "surrogate")).alias("replacements")
        )
    )
    affected_text = F.when(F.isnotnull("replacements"), F.col("text"))
    rewrite_udf = F.arrow_udf(_rewrite_batch, from_arrow_type(_REWRITTEN_TYPE))
    joined = skew_join(
        keyed_docs,
        replacements,
        ["text_key"],
        spread_by=["text_key"],
        table_rows=num_mentions,
    )
    rewritten = joined.withColumn("new", rewrite_udf(affected_text, "replacements"))
    row = (
        F.col("row")
        .withField("text", F.coalesce("new.text", "row.text"))
        .withField(spans, F.coalesce("new.spans", F.array()))
    )
    return rewritten.select(row.alias("row")).select("row.*")


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct `(kind, value, gender)` a `surrogate` that is unique within its kind.

    Surrogates never match a real entity, except that known given names are permuted among
    themselves because a large corpus contains all of them.
    """
    assigned = entities.select(
        "kind", "value", F.col("value").alias("surrogate")
    ).limit(0)
    is_known_name = (F.col("kind") == "given_name") & F.col("value").isin(
        list(GIVEN_NAME_TO_GROUP)
    )
    reserved = entities.where(~is_known_name).select(
        "kind", F.col("value").alias("surrogate")
    )
    pending = entities
    for attempt in range(_MAX_ATTEMPTS):
        candidates = checkpoint(_with_candidate_surrogates(pending, key, attempt))
        accepted = checkpoint(
            candidates.groupBy("kind", "surrogate")
            .agg(F.min("value").alias("value"))
            .join(
                reserved.unionByName(assigned.drop("value")),
                ["kind", "surrogate"],
                "left_anti",
            )
        )
        assigned = assigned.unionByName(accepted)
        if accepted.count() == candidates.count():
            return assigned
        pending = candidates.drop("surrogate").join(
            accepted, ["kind", "value"], "left_anti"
        )
    raise RuntimeError(
        f"the corpus leaves no free surrogates of the kind {pending.first().kind}"
    )


def _extract_entities(df: DataFrame) -> DataFrame:
    """Extract the distinct entities in each text."""

    def detect_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [
                {"text_key": batch["text_key"][row].as_py(), **mention._asdict()}
                for row, mentions in mentions_by_row(batch["text"])
                for mention in {(m.kind, m.value): m for m in mentions}.values()
            ]
            yield pa.RecordBatch.from_pylist(records, pa.schema(_MENTION_TYPE))

    return df.select("text_key", "text").mapInArrow(
        detect_entities, from_arrow_type(_MENTION_TYPE)
    )


def _derive_key(entities: DataFrame) -> bytes:
    checksums = (
        F.bit_xor(F.xxhash64(F.lit(salt), "kind", "value")) for salt in range(4)
    )
    return hashlib.sha256(
        repr(tuple(entities.agg(*checksums).first())).encode()
    ).digest()


def _with_candidate_surrogates(
    entities: DataFrame, key: bytes, attempt: int
) -> DataFrame:
    def generate_candidates(
        kind: pa.Array, value: pa.Array, gender: pa.Array
    ) -> pa.Array:
        rows = zip(kind.to_pylist(), value.to_pylist(), gender.to_pylist())
        return pa.array(
            [generate_surrogate(key, *entity, attempt) for entity in rows], pa.string()
        )

    candidate = F.arrow_udf(generate_candidates, "string")("kind", "value", "gender")
    return entities.withColumn("surrogate", candidate)


def _rewrite_batch(texts: pa.Array, replacements: pa.Array) -> pa.Array:
    rewritten = [None] * len(texts)
    for row, mentions in mentions_by_row(texts):
        entries = replacements[row].as_py()
        surrogates = {
            (entry["kind"], entry["value"]): entry["surrogate"] for entry in entries
        }
        rewritten[row] = _rewrite(texts[row].as_py(), mentions, surrogates)
    return pa.array(rewritten, _REWRITTEN_TYPE)


def _rewrite(
    text: str, mentions: list[Mention], surrogates: dict
) -> tuple[str, list[tuple]]:
    parts = []
    spans = []
    read_offset = 0
    write_offset = 0
    for mention in mentions:
        surrogate = surrogates[mention.kind, mention.value]
        formatted = format_surrogate(
            mention, text[mention.start : mention.stop], surrogate
        )
        parts += [text[read_offset : mention.start], formatted]
        start = write_offset + mention.start - read_offset
        read_offset = mention.stop
        write_offset = start + len(formatted)
        spans.append((mention.kind, start, write_offset))
    return "".join([*parts, text[read_offset:]]), spans
