"""Language identification that combines a text model with page metadata and host priors.

    P(language | page)  ~  P(text | language) P(declared language | language) P(language | host)

The text model is trained on byte trigram counts from labelled documents. The other factors are
estimated from the pages being classified, using each text's posterior as a soft label, so declared
languages are weighted by their accuracy in this corpus. Priors are smoothed hierarchically: host
towards domain, domain towards top-level domain (TLD), and TLD towards the corpus distribution and
its country's language. Each level uses leave-one-out counts, so no page is counted twice or
contributes to its own host, domain or TLD counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    arrow_udf,
    col,
    exists,
    exp,
    from_json,
    greatest,
    lit,
    log,
    lower,
    regexp_extract,
    struct,
    substring_index,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillsight.llm import markup
from tillsight.llm.arrays import slice_by_bytes, concat_utf8_bytes
from tillsight.llm.corpus import (
    extract_host,
    evaluate_once,
    coalesce_empty,
    unpack_rows,
    with_struct_fields,
)
from tillsight.llm.groups import skew_join, with_group_aggregates
from tillsight.session import checkpoint, add_library_to_worker_path

HASH_BITS = 16
# Together with HASH_BITS, this limits the collected and broadcast model to 64 MB.
MAX_LANGUAGES = 256
PSEUDO_COUNT = 0.1
UNDETERMINED = "und"

# Down-weight the text likelihood: each byte appears in three highly correlated trigrams.
TEXT_WEIGHT = 1 / 3
# Weight of the parent-level prior, in pages, when smoothing a host, domain or TLD.
PRIOR_PAGES = 5.0
# Prior probability that a declared language or country-code TLD indicates the correct language.
PRIOR_TRUST = 0.8

# Country-code TLDs, keyed by their dominant language.
COUNTRY_SUFFIXES = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}

_LANGUAGE_DECLARATION_RE = re.compile(
    r"""<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]+)"""
    r"""|<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]+)""",
    re.IGNORECASE,
)
_DOMAIN_PATTERN = r"[^.]*(\.(ac|co|com|edu|gov|net|org)(?=\.[a-z]{2}$))?(\.[^.]*)?$"
# Map digits and punctuation to spaces, since they carry little language signal.
_LETTER_BYTES = np.array(
    [b if b > 127 or chr(b).isalpha() else 0x20 for b in range(256)], np.uint8
)
_NO_TRIGRAM = 2**HASH_BITS


@dataclass(frozen=True)
class TextModel:
    """Per-language log-likelihoods for each trigram hash bucket."""

    languages: list[str]
    weights: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return the weighted log-likelihood of each text (rows) in each language (columns)."""
        buckets, offsets = _hash_trigrams(texts)
        log_likelihoods = [
            np.add.reduceat(row.take(buckets), offsets[:-1], dtype="f8")
            for row in self.weights
        ]
        return np.stack(log_likelihoods, axis=1) * TEXT_WEIGHT


def train(docs: DataFrame) -> TextModel:
    """Train a trigram model on `text` labelled by `lang`, skipping rows where either is null.

    If there are no labels, the model contains only the language `und`.
    """
    add_library_to_worker_path(docs.sparkSession)
    labelled = docs.select("lang", "text").dropna()
    language_rows = docs.select("lang").dropna().distinct().take(MAX_LANGUAGES + 1)
    languages = sorted(row.lang for row in language_rows)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    partial_counts = labelled.mapInArrow(
        _count_trigrams, "lang string, bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = languages or [UNDETERMINED]
    counts = np.zeros((len(languages), _NO_TRIGRAM))
    language_indices = pc.index_in(totals["lang"], pa.array(languages)).to_numpy()
    counts[language_indices, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    log_probs = (
        np.log(counts + PSEUDO_COUNT) - np.log((counts + PSEUDO_COUNT).sum(1))[:, None]
    )
    # Zero out unseen trigrams, which would otherwise favour the language with the least text.
    weights = np.pad(log_probs * counts.any(axis=0), ((0, 0), (0, 1)))
    return TextModel(languages, weights.astype(np.float32))


def extract_language_signals(pages: DataFrame) -> DataFrame:
    """Replace each page's `html` with its `text` and `declared` language, and add its `host`.

    Boilerplate such as menus and footers is often in another language, so it is used only when the
    page has no other text.
    """
    add_library_to_worker_path(pages.sparkSession)

    @arrow_udf("text string, declared string")
    def parse_html(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_by_bytes(batch):
                columns = zip(
                    *map(_extract_text_and_declaration, batch[chunk].to_pylist())
                )
                fields = [pa.array(column, pa.string()) for column in columns]
                yield pa.StructArray.from_arrays(fields, ["text", "declared"])

    return (
        with_struct_fields(pages, parse_html("html"))
        .withColumn("host", extract_host("url"))
        .drop("html")
    )


def identify_language(df: DataFrame, model: TextModel) -> DataFrame:
    """Replace each row's `text` with its predicted `language` and posterior `confidence`.

    The full text is scored. The input must also have a `host` and a `declared` language such as
    `en-GB`. `text_language` is the text-only prediction, or null if the model recognises none of
    the trigrams. The three output columns overwrite existing columns with the same names.

    Null, empty or unknown signals are ignored, so every row gets a language, falling back to the
    most common one. Ties are broken in code point order. Duplicate rows are counted separately,
    and empty input returns an empty result.
    """
    add_library_to_worker_path(df.sparkSession)
    model_bc = df.sparkSession.sparkContext.broadcast(model)
    languages = lit(model.languages)
    num_languages = len(model.languages)

    @arrow_udf("array<double>")
    def score_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_bytes(texts):
                yield pa.array(
                    model_bc.value.evidence(texts[chunk]).tolist(),
                    pa.list_(pa.float64()),
                )

    declared = regexp_extract(lower(coalesce_empty("declared")), "[a-z]+", 0)
    pages = df.select(
        struct("*").dropFields("text").alias("row"),
        coalesce_empty("host").alias("host"),
        array_position(languages, declared).cast("int").alias("declared"),
        score_text("text").alias("evidence"),
    )
    has_evidence = exists("evidence", lambda value: value != 0)
    vote = when(has_evidence, _softmax(col("evidence"))).otherwise(
        lit([0.0] * num_languages)
    )
    pages = checkpoint(pages.withColumn("vote", vote))

    votes_by_declaration = np.zeros((num_languages + 1, num_languages))
    for declaration, votes in (
        pages.groupBy("declared").agg(_sum_votes("vote", num_languages)).collect()
    ):
        votes_by_declaration[declaration] = votes
    host_priors = _compute_host_priors(
        pages, model.languages, votes_by_declaration.sum(axis=0)
    )

    pages = pages.withColumn("spread", xxhash64("evidence", to_json("row")))
    prior = _smooth_language_shares("host_votes", "vote", col("prior"))
    declaration_likelihood = _declaration_likelihoods(votes_by_declaration)[
        col("declared")
    ]
    context_log_probs = zip_with(prior, declaration_likelihood, lambda a, b: log(a * b))
    posterior = _softmax(zip_with("evidence", context_log_probs, lambda a, b: a + b))
    scored = skew_join(pages, host_priors, ["host"], "spread").withColumn(
        "posterior", posterior
    )

    def argmax_language(probs_col: str) -> Column:
        return languages[
            array_position(probs_col, array_max(probs_col)).cast("int") - 1
        ]

    output_columns = {
        "language": argmax_language("posterior"),
        "confidence": F.round(array_max("posterior"), 6),
        "text_language": when(has_evidence, argmax_language("vote")),
    }
    return unpack_rows(scored, output_columns)


def _compute_host_priors(
    pages: DataFrame, languages: Sequence[str], corpus_votes: np.ndarray
) -> DataFrame:
    """Return each `host` with its summed `host_votes` and a `prior` estimated from other hosts."""
    num_languages = len(languages)
    hosts = pages.groupBy("host").agg(
        _sum_votes("vote", num_languages).alias("host_votes")
    )
    level_columns = {
        "domain": regexp_extract("host", _DOMAIN_PATTERN, 0),
        "suffix": substring_index("host", ".", -1),
    }
    hosts = hosts.withColumns(level_columns)
    for level in level_columns:
        aggregates = {f"{level}_votes": _sum_votes("host_votes", num_languages)}
        hosts = with_group_aggregates(checkpoint(hosts), [level], "host", **aggregates)

    corpus_shares = (corpus_votes + 1) / (corpus_votes + 1).sum()
    country_weights = [
        PRIOR_TRUST
        * col("suffix").isin(COUNTRY_SUFFIXES.get(language, "").split()).cast("int")
        + (1 - PRIOR_TRUST) * float(share)
        for language, share in zip(languages, corpus_shares)
    ]
    suffix_prior = _smooth_language_shares(
        "suffix_votes", "domain_votes", _normalise(array(*country_weights))
    )
    domain_prior = _smooth_language_shares("domain_votes", "host_votes", suffix_prior)
    return hosts.select("host", "host_votes", domain_prior.alias("prior"))


def _declaration_likelihoods(votes_by_declaration: np.ndarray) -> Column:
    """Return P(declaration | language) by declaration. Index 0 (missing or unknown) is uniform."""
    num_languages = votes_by_declaration.shape[1]
    prior = PRIOR_TRUST * np.eye(num_languages) + (1 - PRIOR_TRUST) / num_languages
    smoothed_counts = votes_by_declaration[1:] + PRIOR_PAGES * prior
    likelihoods = np.vstack(
        [np.ones(num_languages), smoothed_counts / smoothed_counts.sum(axis=0)]
    )
    return from_json(lit(str(likelihoods.tolist())), "array<array<double>>")


def _sum_votes(votes_col: str, num_languages: int) -> Column:
    return array(*(F.sum(col(votes_col)[i]) for i in range(num_languages)))


def _smooth_language_shares(
    votes_col: str, own_votes_col: str, prior: Column
) -> Column:
    """Return a group's leave-one-out language distribution, smoothed towards `prior`."""
    other_votes = zip_with(
        votes_col, own_votes_col, lambda total, own: greatest(total - own, lit(0.0))
    )
    return _normalise(
        zip_with(other_votes, prior, lambda count, share: count + PRIOR_PAGES * share)
    )


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        sum_expr = aggregate(values, lit(0.0), lambda acc, value: acc + value)
        return evaluate_once(
            sum_expr, lambda total: transform(values, lambda value: value / total)
        )

    return evaluate_once(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def stable_exp(values: Column) -> Column:
        return evaluate_once(
            array_max(values),
            lambda max_logit: transform(values, lambda x: exp(x - max_logit)),
        )

    return _normalise(evaluate_once(logits, stable_exp))


def _extract_text_and_declaration(html: str | None) -> tuple[str, str | None]:
    root = markup.parse(html)
    match = _LANGUAGE_DECLARATION_RE.search(html or "")
    text = " ".join(markup.iter_text_blocks(root, with_furniture=False)) or " ".join(
        markup.iter_text_blocks(root)
    )
    return text, match and match[match.lastindex]


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each byte, and the texts' byte offsets."""
    data, offsets = concat_utf8_bytes(pc.utf8_lower(texts))
    data = np.pad(_LETTER_BYTES.take(data), 1, constant_values=0x20).astype(np.uint32)
    packed = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    buckets = packed * np.uint32(0x9E3779B1) >> (32 - HASH_BITS)
    return np.where(data[1:-1] == 0x20, _NO_TRIGRAM, buckets).astype(np.intp), offsets


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            docs = batch[chunk]
            for language in docs["lang"].unique().to_pylist():
                buckets, _ = _hash_trigrams(
                    docs["text"].filter(pc.equal(docs["lang"], language))
                )
                counts = np.bincount(buckets, minlength=_NO_TRIGRAM + 1)[:_NO_TRIGRAM]
                totals[language] = totals.get(language, 0) + counts
    for language, counts in totals.items():
        nonzero = np.flatnonzero(counts)
        columns = {
            "lang": pa.repeat(language, len(nonzero)),
            "bucket": nonzero,
            "count": counts[nonzero],
        }
        yield pa.record_batch(columns)
