"""Quality rules: a table of thresholds compiled into one projection of text measures.

Each text is measured once with Spark's own functions (word and character counts, symbols,
stop words, repeated lines and repeated three-word windows). ``RULES`` bounds ratios of these
measures; ``verdict`` turns the table into a single boolean expression, so adding a rule is
adding a line. Nothing is shuffled: every document is judged on its own.

The stop words cover the languages named below. Texts mostly in other scripts than Latin, Cyrillic
and Greek are not held against them, nor against the usual length of words, since Chinese, Japanese
and Thai put no spaces between words. A clean text in one of these scripts but in a language that is
not listed, such as Basque or Swahili, may fail for lack of stop words.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.words import bind, words_of

#: Frequent function words of English, German, French and Spanish prose.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "was", "with", "as", "on", "be", "at", "by", "this", "it",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "ein",
    "le", "la", "les", "et", "des", "du", "une", "est", "que", "pour", "dans", "qui", "par", "sur", "de", "en", "un",
    "el", "los", "las", "y", "del", "se", "por", "con", "para", "una", "su", "al", "no",
)

#: The same for Italian, Portuguese, Dutch, Swedish, Danish and Norwegian, Finnish, Polish, Czech and Slovak, Hungarian,
#: Romanian, Croatian and Serbian, Turkish, Indonesian, Vietnamese, Russian, Ukrainian, Bulgarian and Greek.
MORE_STOP_WORDS = (
    "il", "di", "che", "è", "per", "non", "della", "sono", "gli", "nel", "os", "uma", "não", "com", "em", "do", "da", "dos", "mais",
    "het", "een", "van", "niet", "zijn", "voor", "met", "och", "att", "det", "som", "är", "på", "av", "inte", "og", "ikke", "til",
    "af", "er", "ja", "että", "oli", "ei", "hän", "ovat", "mutta", "myös", "kun", "na", "się", "nie", "że", "jest", "jak",
    "przez", "dla", "są", "od", "po", "ale", "je", "že", "si", "pro", "ve", "ako", "az", "és", "hogy", "nem", "egy", "volt", "și",
    "nu", "cu", "să", "este", "din", "pe", "kao", "što", "bio", "koji", "bir", "bu", "için", "ile", "çok", "olarak", "daha",
    "gibi", "olan", "kadar", "yang", "dan", "ini", "itu", "dengan", "untuk", "dari", "tidak", "và", "của", "là", "có", "không",
    "được", "những", "и", "в", "не", "на", "что", "с", "по", "как", "это", "из", "у", "к", "і", "що", "з", "та", "до", "від", "е",
    "за", "се", "да", "от", "са", "και", "το", "να", "του", "η", "της", "με", "που", "για", "είναι",
)

#: What remains of a text without the letters of the scripts that stop words are listed for, and without other characters.
OTHER_SCRIPTS = r"[\p{IsLatin}\p{IsCyrillic}\p{IsGreek}\P{L}]+"

SYMBOLS = r"[^#*$%&|<>]+"


class Rule(NamedTuple):
    """``low <= part / whole <= high``; a rule whose whole is 0 does not speak against a text."""

    name: str
    part: str
    whole: str
    low: float
    high: float


#: The limits a kept text stays within. Each bounds one measure by another of the same text.
RULES = (
    Rule("word_length", "word_chars", "n_listed_words", 2.0, 14.0),
    Rule("symbols", "n_symbols", "n_words", 0.0, 0.15),
    Rule("stop_words", "n_stop_words", "n_listed_words", 0.03, 1.0),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.0, 0.4),
)

#: A text with fewer words, or with a larger share of repeated words, is rejected outright.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_lines",
            "n_listed_words")


def _windows(words: Column) -> Column:
    """The hash of each three-word window."""
    hashes = F.transform(words, lambda x, i: F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2)))
    return F.slice(hashes, 1, F.greatest(F.size(words) - 2, F.lit(0)))


def _repeated_words(windows: Column) -> Column:
    """Words covered by three-word windows that occur at least twice in the text.

    Windows are compared by 64-bit hash. Sorting (hash, position) puts equal windows side by
    side, and the positions of the repeated ones, sorted again, give the covered words without
    comparing all windows with each other.
    """
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def positions(s: Column) -> Column:
        same = lambda x, j: x["h"] == F.get(s, j)["h"]
        marked = F.transform(s, lambda x, j: F.when(F.coalesce(same(x, j - 1), F.lit(False))
                                                    | F.coalesce(same(x, j + 1), F.lit(False)), x["i"]))
        return F.array_sort(F.array_compact(marked))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        bind(placed, lambda s: bind(positions(s), covered)))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of ``MEASURES`` (long) to each row; a null text measures 0 everywhere.

    ``n_listed_words`` is 0 for a text mostly in scripts without listed stop words, else ``n_words``.

    ``docs`` must not have columns of these names.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    by_word = bind(words_of(t), lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
        bind(_windows(w), _repeated_words).alias("n_repeat_words"),
        F.size(F.filter(w, lambda x: x.isin(*dict.fromkeys(STOP_WORDS + MORE_STOP_WORDS)))).alias("n_stop_words")))
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    by_line = bind(lines, lambda x: F.struct(F.size(x).alias("n_lines"),
                                             (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    symbols = F.length(F.regexp_replace(t, SYMBOLS, ""))
    measured = docs.withColumns({"_word": by_word, "_line": by_line, "n_symbols": symbols.cast("long")})
    others = F.length(F.regexp_replace(t, OTHER_SCRIPTS, ""))
    parts = {"n_words": "_word", "word_chars": "_word", "n_repeat_words": "_word", "n_stop_words": "_word",
             "n_lines": "_line", "n_dup_lines": "_line"}
    listed = F.when(2 * others > F.col("_word.word_chars"), 0).otherwise(F.col("_word.n_words")).cast("long")
    return (measured.withColumns({k: F.col(v)[k].cast("long") for k, v in parts.items()} | {"n_listed_words": listed})
            .drop("_word", "_line"))


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """True where every rule of the table holds, over the columns that ``measure`` adds."""
    holds = F.lit(True)
    for r in rules:
        part, whole = F.col(r.part), F.col(r.whole)
        holds = holds & ((whole == 0) | ((part >= r.low * whole) & (part <= r.high * whole)))
    return holds


def base_failed() -> Column:
    """Too short to judge, or mostly repetition of itself."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: ``doc_id``, its measures, ``base_failed`` and ``kept``.

    Empty, blank and null texts fail. Repeated rows are judged alike, and an empty table gives
    no rows. Only ``doc_id`` and ``text`` are read.
    """
    measured = measure(docs.select("doc_id", "text")).drop("text")
    return measured.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & verdict(rules))


def keep(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns, whatever these are called."""
    # Spark moves no filter below a row number, so each text is measured once and not per rule.
    measured = measure(docs.select("text", F.struct("*").alias("row"))).withColumn("at", F.monotonically_increasing_id())
    return measured.where(~base_failed() & verdict(rules) & (F.col("at") >= 0)).select("row.*")
