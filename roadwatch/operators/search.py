"""Word-level search over store documents, with BM25 ranking.

A parameter matches a document when the document's field shares at least one word
token with the parameter's text (``roadwatch.functions.tokens``); a request matches when
every given parameter does. A null or ``''`` parameter is not given; a request with no
given parameter matches every document.

Ranking uses BM25 (Robertson and Zaragoza, 2009) with k1 = 1.2 and b = 0.75:

    score = sum over given fields f and distinct query tokens t found in the field of
            idf(f, t) * tf / (tf + k1 * (1 - b + b * dl / avgdl_f))
    idf(f, t) = ln(1 + (N_f - n_ft + 0.5) / (n_ft + 0.5))

where tf is the token's count in the document's field, dl the field's token count,
N_f the documents with at least one token in f, n_ft those containing t, and avgdl_f
the mean dl over those N_f. Statistics cover the whole store, before filtering.

Whether a document matches and how it scores depend only on the values of its four
searchable fields, and the store repeats those values heavily (one alert is stored many
times; a few thousand streets and communes cover millions of documents). Users also ask
the same again and again. Many requests are therefore answered together, by an inverted
index over values:

1. the store is reduced to its distinct field-value combinations with document counts
   (a partial aggregation, so a hot alert costs one row per task);
2. each distinct value of each field is tokenised once; store statistics (N, n, avgdl)
   are sums of counts over values;
3. requests with the same words are answered once, and a request with a word-less or
   unknown parameter is answered without looking further;
4. every other request looks up the combinations that hold a word of its rarest
   parameter; its other parameters are only compared with those, so the rows joined are
   a few times the matches, however common the other words are;
5. counts per request or per type are sums of combination counts; only for ranked
   answers are combinations expanded to documents, and only those that can reach the
   top ``limit`` (by cumulative count in score order), each contributing at most its
   ``limit`` lowest doc ids, since all documents of a combination tie on score.

What a search would find with one parameter less is looked up in the same pass, as
searches of their own with the other parameters.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions import tokens
from roadwatch.session import shared_dir

K1 = 1.2
B = 0.75
DEFAULT_LIMIT = 1000

# Search parameter -> document field it matches.
FIELDS = {
    "type": "type",
    "alertType": "data.alertType",
    "streetName": "data.streetName",
    "commune": "data.commune",
}


def check_params(params: dict) -> None:
    unknown = sorted(set(params) - set(FIELDS))
    if unknown:
        raise ValueError(f"unknown search parameters: {unknown}; accepted: {sorted(FIELDS)}")


def _given(v) -> bool:
    return v is not None and v != ""


def match_events(docs: DataFrame, field: str, text: str) -> DataFrame:
    """Documents whose ``field`` (a store column path) shares a word with ``text``."""
    return docs.filter(F.coalesce(F.arrays_overlap(tokens(F.col(field)), tokens(F.lit(text))), F.lit(False)))


def filter_events(docs: DataFrame, **params) -> DataFrame:
    """Documents matching every given parameter (``type``, ``alertType``, ``streetName``,
    ``commune``); with none given, every document. Unknown parameters raise."""
    check_params(params)
    conds = [F.coalesce(F.arrays_overlap(tokens(F.col(FIELDS[p])), tokens(F.lit(v))), F.lit(False))
             for p, v in params.items() if _given(v)]
    return docs.filter(reduce(and_, conds)) if conds else docs


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests that name no parameter beyond the four accepted ones."""
    return requests.filter(F.size("other_params") == 0)


def invalid_requests(requests: DataFrame) -> DataFrame:
    """``request_id`` and the sorted distinct unknown parameter names of each request
    that sent any; such a request is an error, not a search for everything."""
    return (requests.filter(F.size("other_params") > 0)
            .select("request_id", F.array_sort(F.array_distinct("other_params")).alias("unknown_params")))


def _given_col(c: Column) -> Column:
    return c.isNotNull() & (c != "")


# Each searchable field has one bit; a request's mask has the bits of its given parameters.
FIELD_BITS = {p: 1 << i for i, p in enumerate(FIELDS)}


def _has_bit(mask: Column, p: str) -> Column:
    return (mask.bitwiseAND(F.lit(FIELD_BITS[p]))) != 0


def asked_words(requests: DataFrame) -> DataFrame:
    """``request_id``, ``mask`` (the parameters it gives), ``words`` (per field, the sorted
    distinct tokens of its parameter, null if not given) and ``asked``, a text that is the
    same for all requests that ask for the same words."""
    words = F.array(*[F.when(_given_col(F.col(p)), F.array_sort(F.array_distinct(tokens(F.col(p))))) for p in FIELDS])
    mask = reduce(lambda a, b: a + b, [F.when(_given_col(F.col(p)), F.lit(b)).otherwise(0) for p, b in FIELD_BITS.items()])
    return (requests.select("request_id", mask.alias("mask"), words.alias("words"))
            .withColumn("asked", F.to_json("words")))


def value_combinations(docs: DataFrame) -> DataFrame:
    """Distinct combinations of the four searchable field values: ``combo`` (its number),
    the four values (named after the parameters) and ``docs`` (how many documents carry it).

    The table has one row per distinct combination - far fewer than documents - and
    every later step reads it several times, so it is checkpointed once: the store is
    scanned for it once, and its lineage is cut.
    """
    shared_dir(docs.sparkSession)
    vals = [F.col(path).alias(p) for p, path in FIELDS.items()]
    return (docs.select(*vals).groupBy(*FIELDS).agg(F.count(F.lit(1)).alias("docs"))
            .withColumn("combo", combo_key()).checkpoint())


def combo_key() -> Column:
    """A number for each row, good only in a table that is checkpointed with it. What is sorted by
    combination would otherwise carry all its texts."""
    return F.monotonically_increasing_id()


def field_values(combos: DataFrame) -> DataFrame:
    """(field, value, docs, combos, toks): every distinct value of every field with the
    number of documents and of combinations that have it, and its tokens. ``field`` is the
    field's place in ``FIELDS``."""
    return (combos.select("docs", F.posexplode(F.array(*FIELDS)).alias("field", "value"))
            .groupBy("field", "value").agg(F.sum("docs").alias("docs"), F.count(F.lit(1)).alias("combos"))
            .withColumn("toks", tokens(F.col("value"))))


def field_words(values: DataFrame) -> DataFrame:
    """(field, token, value, docs, combos) per distinct token of each field value."""
    return values.select("field", F.explode(F.array_distinct("toks")).alias("token"), "value", "docs", "combos")


def field_statistics(values: DataFrame) -> DataFrame:
    """(field, n_docs, avgdl) over documents with at least one token in the field."""
    dl = F.size("toks")
    return (values.filter(dl > 0).groupBy("field")
            .agg(F.sum("docs").alias("n_docs"), (F.sum(F.col("docs") * dl) / F.sum("docs")).alias("avgdl")))


def known_words(asked: DataFrame, values: DataFrame) -> DataFrame:
    """``asked``, ``mask`` and ``fields`` of every different request: for each parameter with
    a word that the store knows, ``combos`` (how many combinations a look-up would find, at
    most), ``field``, ``avgdl`` and ``terms`` (token, idf), the rarest parameter first."""
    words = (asked.dropDuplicates(["asked"]).select("asked", "mask", F.posexplode("words").alias("field", "toks"))
             .select("asked", "mask", "field", F.explode("toks").alias("token")))
    # Document frequency of each token: documents whose field value contains it.
    known = (field_words(values).groupBy("field", "token").agg(F.sum("docs").alias("n"), F.sum("combos").alias("combos"))
             .join(F.broadcast(field_statistics(values)), "field"))  # one row per searchable field
    idf = F.log(1 + (F.col("n_docs") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    return (words.join(known, ["field", "token"])
            .groupBy("asked", "mask", "field")
            .agg(F.sum("combos").alias("combos"), F.first("avgdl").alias("avgdl"),
                 F.array_sort(F.collect_list(F.struct("token", idf.alias("idf")))).alias("terms"))
            .groupBy("asked", "mask")
            .agg(F.array_sort(F.collect_list(F.struct("combos", "field", "avgdl", "terms"))).alias("fields")))


def projections(combos: DataFrame, masks: DataFrame, carry: int = 0) -> DataFrame:
    """Combinations projected onto the fields of each request mask present in ``masks``
    (plus the ``carry`` fields): ``mask, combo, docs`` and the projected values
    (null outside the projection). A combination with a null in a masked field can't
    match such a request and is left out."""
    every = F.array(*[F.lit(m) for m in range(1, 1 << len(FIELDS))])
    x = (combos.select("*", F.explode(every).alias("mask"))
         .join(F.broadcast(masks.select("mask").distinct()), "mask", "left_semi"))  # at most 15 masks
    kept = F.col("mask").bitwiseOR(F.lit(carry))
    filled = reduce(and_, [~_has_bit(F.col("mask"), p) | F.col(p).isNotNull() for p in FIELDS])
    return x.filter(filled).select("mask", "combo", "docs", *_projected(kept))


def _projected(mask: Column) -> list[Column]:
    """The four values, null where ``mask`` lacks the field's bit."""
    return [F.when(_has_bit(mask, p), F.col(p)).alias(p) for p in FIELDS]


def _field_score(field: Column, toks: Column) -> Column:
    """The BM25 score of one parameter against the tokens of a value."""
    norm = K1 * (1 - B + B * F.size(toks) / field["avgdl"])

    def add(total: Column, term: Column) -> Column:
        tf = F.size(F.filter(toks, _equals(term["token"])))
        return total + term["idf"] * tf / (tf + norm)

    return F.aggregate(field["terms"], F.lit(0.0), add)


def matched_projections(combos: DataFrame, values: DataFrame, known: DataFrame, carry: int = 0) -> DataFrame:
    """(asked, mask, pkey, docs, score, projected values) for every projected key that matches
    all given parameters of a request. ``pkey`` is the lowest ``combo`` behind the key, which
    names it among the keys of its mask.

    ``known`` is a result of ``known_words``; requests with a parameter that the store knows no
    word of match nothing here.
    """
    known = known.filter(F.size("fields") == F.bit_count("mask"))
    looked_up = (known.select("asked", "mask", F.get("fields", F.lit(0)).alias("f"))
                 .select("asked", "mask", "f.field", F.explode("f.terms.token").alias("token"))
                 .join(field_words(values), ["field", "token"])
                 .select("asked", "mask", "field", "value").distinct()
                 .join(known, ["asked", "mask"]))
    keys = (projections(combos, known, carry).groupBy("mask", *FIELDS)
            .agg(F.sum("docs").alias("docs"), F.min("combo").alias("pkey"))
            .withColumn("toks", F.array(*[tokens(F.col(p)) for p in FIELDS])))
    keys = keys.select("*", F.posexplode(F.array(*FIELDS)).alias("field", "value")).filter(
        F.col("value").isNotNull() & F.expr("shiftright(mask, field) & 1 = 1"))

    def holds(f: Column) -> Column:
        return F.coalesce(F.arrays_overlap(F.get("toks", f["field"]), f["terms"]["token"]), F.lit(False))

    score = F.aggregate("fields", F.lit(0.0), lambda total, f: total + _field_score(f, F.get("toks", f["field"])))
    return (looked_up.join(keys, ["mask", "field", "value"]).filter(F.forall("fields", holds))
            .select("asked", "mask", "pkey", "docs", *FIELDS, score.alias("score")))


def _reachable(scored: DataFrame, limit: int) -> DataFrame:
    """Keys that can hold one of a request's ``limit`` best documents, with ``room``: how many
    of the ``limit`` places documents of a better score leave. Both windows share one sort."""
    order = Window.partitionBy("asked").orderBy(F.desc("score"), F.asc("pkey"))
    equal = Window.partitionBy("asked").orderBy(F.desc("score")).rangeBetween(Window.currentRow, Window.currentRow)
    before = F.coalesce(F.sum("docs").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (scored.withColumn("__before", before).withColumn("room", limit - F.min("__before").over(equal))
            .filter(F.col("room") > 0).select("asked", "mask", "pkey", "score", "room"))


def search_requests(docs: DataFrame, requests: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The best ``limit`` documents of every valid request: request_id, doc_id, rank and
    score rounded to six decimals; ranked by that score descending, then doc_id.

    A request with no given parameter returns the ``limit`` lowest doc ids, score 0.
    """
    asked = asked_words(valid_requests(requests))
    combos = value_combinations(docs)
    # Different requests get numbers, so that their many candidates needn't carry the words.
    known = known_words(asked, field_values(combos)).withColumn("number", F.monotonically_increasing_id()).checkpoint()
    scored = (matched_projections(combos, field_values(combos), known.withColumn("asked", F.col("number")).drop("number"))
              .select("asked", "mask", "pkey", "docs", F.round("score", 6).alias("score")))
    # Every step below starts from these keys, so requests are matched with values only once.
    reach = _reachable(scored, limit).checkpoint()
    # The lowest ``limit`` doc ids of each reachable key: only documents of combinations
    # behind a reachable key are read (matched on the four values, nulls equal), each
    # combination keeps its lowest ``limit`` ids (a hot combination ships at most
    # ``limit`` rows per task), then each key keeps the lowest over its combinations.
    wanted = reach.select("mask", "pkey").distinct()
    key_values = wanted.join(combos.withColumnRenamed("combo", "pkey"), "pkey").select(
        F.col("mask").alias("__mask"), "pkey", *[c.alias(f"__{p}") for p, c in zip(FIELDS, _projected(F.col("mask")))])
    same = reduce(and_, [F.col(p).eqNullSafe(F.col(f"__{p}")) for p in FIELDS])
    key_of_combo = (projections(combos, wanted).join(key_values, (F.col("mask") == F.col("__mask")) & same)
                    .select("mask", "pkey", "combo"))
    needed = combos.join(key_of_combo.select("combo").distinct(), "combo", "left_semi").select(
        "combo", *[F.col(p).alias(f"__{p}") for p in FIELDS])
    doc_vals = docs.select("doc_id", *[F.col(path).alias(p) for p, path in FIELDS.items()])
    doc_combos = doc_vals.join(needed, same).select("combo", "doc_id")
    first_of_combo = dedup_first_n(doc_combos, ["combo"], "doc_id", limit)
    first_of_key = dedup_first_n(key_of_combo.join(first_of_combo, "combo").select("mask", "pkey", "doc_id"),
                                 ["mask", "pkey"], "doc_id", limit)
    candidates = (reach.join(first_of_key, ["mask", "pkey"]).filter(F.col("__n") <= F.col("room"))
                  .select(F.col("asked").alias("number"), "doc_id", "score"))
    w = Window.partitionBy("number").orderBy(F.desc("score"), F.asc("doc_id"))
    ranked = (candidates.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit)
              .join(asked.join(known, "asked").select("request_id", "number"), "number")
              .select("request_id", "doc_id", "rank", "score"))
    # Every document matches a request without parameters; its answer is the first
    # ``limit`` documents by id, at most ``limit`` rows to pair with each such request.
    lowest = docs.select("doc_id").orderBy("doc_id").limit(limit)
    lowest = lowest.withColumn("rank", F.row_number().over(Window.orderBy("doc_id")))
    everything = (asked.filter("mask = 0").crossJoin(F.broadcast(lowest))
                  .select("request_id", "doc_id", "rank", F.lit(0.0).alias("score")))
    return ranked.unionByName(everything)


def dedup_first_n(df: DataFrame, keys: list[str], order: str, n: int) -> DataFrame:
    """The first ``n`` rows per ``keys`` by ``order``, with their place ``__n``; limited on each
    task before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("__n", F.row_number().over(w)).filter(F.col("__n") <= n)


def search_events(docs: DataFrame, limit: int = DEFAULT_LIMIT, **params) -> DataFrame:
    """The best ``limit`` documents for one request: doc_id, rank, score.

    With a single request the store statistics are a handful of numbers - per given
    field the documents with tokens, their total token count, and the document frequency
    of each query token - so they are computed in one aggregation and applied as
    constants: matching and scoring are then a map-only pass, and the top ``limit`` is
    taken without a full sort.
    """
    check_params(params)
    given = {p: v for p, v in params.items() if _given(v)}
    if not given:
        return _lowest_ids(docs, limit).select("doc_id", "rank", F.lit(0.0).alias("score"))
    query = {p: F.array_distinct(tokens(F.lit(v))) for p, v in given.items()}
    stats = _single_request_statistics(docs, query)
    terms, conds = [], []
    for p, q in query.items():
        toks = tokens(F.col(FIELDS[p]))
        conds.append(F.coalesce(F.arrays_overlap(toks, q), F.lit(False)))
        n_docs, dl_sum, doc_freq = stats[p]
        if not n_docs:
            continue
        avgdl = dl_sum / n_docs
        norm = K1 * (1 - B + B * F.size(toks) / F.lit(avgdl))
        for i, n in enumerate(doc_freq):
            idf = math.log(1 + (n_docs - n + 0.5) / (n + 0.5))
            tf = F.size(F.filter(toks, _equals(F.element_at(q, i + 1))))
            terms.append(F.when(tf > 0, F.lit(idf) * tf / (tf + norm)).otherwise(F.lit(0.0)))
    score = reduce(lambda a, b: a + b, terms, F.lit(0.0))
    best = (docs.filter(reduce(and_, conds)).select("doc_id", F.round(score, 6).alias("score"))
            .orderBy(F.desc("score"), F.asc("doc_id")).limit(limit))
    # At most ``limit`` rows remain, so ranking them needs no partitioning.
    rank = F.row_number().over(Window.orderBy(F.desc("score"), F.asc("doc_id")))
    return best.select("doc_id", rank.alias("rank"), "score")


def search_documents(docs: DataFrame, limit: int = DEFAULT_LIMIT, **params) -> DataFrame:
    """The documents that ``search_events`` finds, with ``rank`` and ``score`` added."""
    # At most ``limit`` hits are broadcast.
    return docs.join(F.broadcast(search_events(docs, limit, **params)), "doc_id")


def _equals(value: Column):
    """A one-argument lambda for array functions: element equals ``value``."""
    return lambda x: x == value


def _contained_in(array: Column):
    """A one-argument lambda for array functions: 1 when ``array`` holds the element."""
    return lambda t: F.array_contains(array, t).cast("long")


def _single_request_statistics(docs: DataFrame, query: dict) -> dict:
    """Per given field: (documents with tokens, their total token count, [document
    frequency of each distinct query token]), over the whole store in one aggregation.
    The result is a few numbers per field, fetched to build the score expression."""
    parts = []
    for p, q in query.items():
        toks = tokens(F.col(FIELDS[p]))
        n = F.coalesce(F.size(toks), F.lit(0))  # a null field has no tokens
        has = (n > 0).cast("long")
        hits = F.transform(q, _contained_in(toks))
        parts.append(F.struct(F.lit(p).alias("field"), has.alias("has"),
                              F.when(n > 0, n).otherwise(0).cast("long").alias("dl"), hits.alias("hits")))
    x = docs.select(F.explode(F.array(*parts)).alias("f"))
    rows = (x.select("f.field", "f.has", "f.dl", F.posexplode_outer("f.hits").alias("pos", "hit"))
            .groupBy("field", "pos").agg(F.sum("has").alias("has"), F.sum("dl").alias("dl"), F.sum("hit").alias("n"))
            .collect())
    out = {}
    for p in query:
        mine = sorted((r for r in rows if r["field"] == p), key=lambda r: (r["pos"] is None, r["pos"]))
        if not mine:
            out[p] = (0, 0, [])
            continue
        first = mine[0]
        out[p] = (first["has"] or 0, first["dl"] or 0, [r["n"] or 0 for r in mine if r["pos"] is not None])
    return out


def _lowest_ids(docs: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` lowest doc ids with their 1-based rank."""
    lowest = docs.select("doc_id").orderBy("doc_id").limit(limit)
    return lowest.withColumn("rank", F.row_number().over(Window.orderBy("doc_id")))


def hit_counts(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Per valid request, the number of matching documents (no cap)."""
    asked = asked_words(valid_requests(requests))
    combos = value_combinations(docs)
    values = field_values(combos)
    hits = (matched_projections(combos, values, known_words(asked, values))
            .groupBy("asked").agg(F.sum("docs").alias("hits")))
    # One row, the store size, which is the hit count of a request without parameters.
    total = F.broadcast(docs.agg(F.count(F.lit(1)).alias("total")))
    return asked.join(hits, "asked", "left").crossJoin(total).select(
        "request_id", F.when(F.col("mask") == 0, F.col("total")).otherwise(F.coalesce("hits", F.lit(0))).alias("hits"))


def relaxed_counts(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """What each valid request that finds nothing would find with one parameter less.

    One row per parameter that such a request gives: ``request_id``, ``dropped`` (the
    parameter's name) and ``hits`` (documents that match all its others, so every document
    if there is no other). Every request is matched as it is and without each of its parameters
    in one pass, since moving the store's keys to the requests costs more than matching them.
    """
    asked = asked_words(valid_requests(requests))
    combos = value_combinations(docs)
    # Both are small (the store's vocabulary, the different requests) and read by every step below.
    values = field_values(combos).checkpoint()
    known = known_words(asked, values).withColumn("number", F.monotonically_increasing_id()).checkpoint()
    mask = F.col("mask")
    parts = F.array_compact(F.array(mask, *[F.when(_has_bit(mask, p), mask - b) for p, b in FIELD_BITS.items()]))
    searches = known.select(F.col("number").alias("asked"), "fields", F.explode(parts).alias("mask")).withColumn(
        "fields", F.filter("fields", lambda f: F.getbit(mask, f["field"]) == 1))
    hits = (matched_projections(combos, values, searches.filter("mask > 0"))
            .groupBy(F.col("asked").alias("number"), "mask").agg(F.sum("docs").alias("hits")).checkpoint())
    # A request without any known word has no number, and no hits.
    missed = (asked.filter("mask > 0").join(known.select("asked", "number"), "asked", "left")
              .join(hits, ["number", "mask"], "left_anti"))
    given = F.array_compact(F.array(*[
        F.when(_has_bit(mask, p), F.struct(F.lit(p).alias("dropped"), (mask - b).alias("others")))
        for p, b in FIELD_BITS.items()]))
    total = F.broadcast(docs.agg(F.count(F.lit(1)).alias("total")))  # one row
    return (missed.select("request_id", "number", F.inline(given))
            .join(hits.withColumnRenamed("mask", "others"), ["number", "others"], "left").crossJoin(total)
            .select("request_id", "dropped", F.when(F.col("others") == 0, F.col("total"))
                    .otherwise(F.coalesce("hits", F.lit(0))).alias("hits")))


def type_counts(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Per valid request and ``data.alertType`` (null is its own group), the number of
    matching documents."""
    asked = asked_words(valid_requests(requests))
    combos = value_combinations(docs)
    values = field_values(combos)
    matched = (matched_projections(combos, values, known_words(asked, values), carry=FIELD_BITS["alertType"])
               .groupBy("asked", F.col("alertType").alias("alert_type"))
               .agg(F.sum("docs").cast("long").alias("count"))
               .join(asked.select("request_id", "asked"), "asked"))
    per_type = combos.groupBy(F.col("alertType").alias("alert_type")).agg(F.sum("docs").cast("long").alias("count"))
    # A request without parameters matches the whole store: its breakdown is the
    # store's per-type count, one row per alert type (an open set, so no broadcast hint).
    everything = asked.filter("mask = 0").crossJoin(per_type)
    return matched.select("request_id", "alert_type", "count").unionByName(
        everything.select("request_id", "alert_type", "count"))
