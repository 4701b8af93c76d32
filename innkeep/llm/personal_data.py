"""Finding and redacting personal data with column expressions only.

Generators propose spans for e-mail addresses, IP addresses, card numbers and phone numbers. A
strict pattern per kind, with a check on its digits, gives the *base* spans. These patterns take
numbers that stand side by side for one long number, which then fails its check, so wider
generators propose overlapping spans as well. Boosted trees judge those by their format and their
surroundings. The trees are trained on the strict patterns' matches in the same table, valid ones
against failing ones. All features are small integers, so the whole table reduces to counts of
feature combinations, and their number does not grow with the table. The threshold is the lowest
score from which on nearly all training spans are valid.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

#: Strict patterns. Possessive quantifiers and the guards at the front change no match; they keep
#: the search linear in long runs of letters or digits.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Wider patterns: letters of any script, and single numbers inside longer runs.
WIDE = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++(?:@| ?[\[(]at[\])] ?)[\p{L}\p{N}-]++"
             r"(?:\.[\p{L}\p{N}-]++)++",
    "ip": r"(?<![0-9])[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{16,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])",
    "phone": r"\+[0-9](?:[ ().-]{0,3}[0-9]){7,14}(?![0-9])",
}
#: What every match of the kind contains; texts without it are not searched further.
NEEDS = {"email": r"@|[\[(]at[\])]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][ -]?[0-9]",
         "phone": r"\+[0-9]"}
FEATURES = ("kind", "digits", "checksum", "octets", "before", "after", "context")

SPAN = "struct<start:int,stop:int,hit:string,left:string,right:string>"


def _located(pattern: str, needs: str) -> Column:
    """All matches of a pattern with their place and the text on either side, in order."""
    quoted = pattern.replace("\\", "\\\\")
    return F.expr(f"""
        CASE WHEN text RLIKE '{needs.replace(chr(92), chr(92) * 2)}' THEN aggregate(
            transform(
                array(named_struct('gaps', split(text, '{quoted}', -1),
                                   'hits', regexp_extract_all(text, '{quoted}', 0))),
                both -> transform(both.gaps, (gap, i) -> named_struct(
                    'gap', gap, 'hit', get(both.hits, i), 'next', get(both.gaps, i + 1))))[0],
            named_struct('at', 0, 'found', CAST(array() AS array<{SPAN}>)),
            (acc, x) -> named_struct(
                'at', acc.at + length(x.gap) + coalesce(length(x.hit), 0),
                'found', CASE WHEN x.hit IS NULL THEN acc.found ELSE concat(acc.found, array(
                    named_struct('start', acc.at + length(x.gap),
                                 'stop', acc.at + length(x.gap) + length(x.hit),
                                 'hit', x.hit, 'left', right(x.gap, 24), 'right', left(x.next, 1)))) END),
            acc -> acc.found)
        ELSE CAST(array() AS array<{SPAN}>) END""")


def _kind_of(char: Column) -> Column:
    return (F.when(F.length(char) == 0, 0).when(char.rlike(r"\s"), 1).when(char.rlike(r"\p{L}"), 2)
            .when(char.rlike("[0-9]"), 3).otherwise(4))


def _judged(kind: str, spans: Column) -> Column:
    """Add to each span its features and whether it passes the strict check of its kind."""
    def judge(x: Column) -> Column:
        digits = F.regexp_replace(x.hit, "[^0-9]", "")
        count, checksum = F.length(digits), F.call_function("luhn_check", digits)
        octets = x.hit.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$")
        valid = {"email": F.lit(True), "ip": octets, "card": count.between(16, 19) & checksum,
                 "phone": count.between(8, 15)}[kind]
        context = (F.when(x.left.rlike(r"(?i)\b(?:phone|tel|call|mobile|fax)\b"), 1)
                   .when(x.left.rlike(r"(?i)\b(?:card|visa|credit|debit)\b"), 2)
                   .when(x.left.rlike(r"(?i)\b(?:order|invoice|no|id|ref|serial|version)\b"), 3)
                   .otherwise(0))
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), x.start.alias("start"), x.stop.alias("stop"),
            valid.alias("valid"), F.least(count, F.lit(20)).alias("digits"),
            checksum.cast("int").alias("checksum"), octets.cast("int").alias("octets"),
            _kind_of(F.right(x.left, F.lit(1))).alias("before"),
            _kind_of(F.left(x.right, F.lit(1))).alias("after"), context.alias("context"))
    return F.transform(spans, judge)


def _proposed(docs: DataFrame, patterns: dict[str, str], name: str) -> DataFrame:
    return docs.withColumn(name, F.concat(
        *(_judged(kind, _located(patterns[kind], NEEDS[kind])) for kind in KINDS)))


def fit_trees(cells: np.ndarray, good: np.ndarray, bad: np.ndarray, rounds: int = 12,
              depth: int = 3, rate: float = 0.5) -> tuple[list, float]:
    """Boost trees on feature combinations with their counts of valid and failing spans.

    A tree is a leaf value or (feature, limit, tree up to the limit, tree above it). Also returns
    the calibrated threshold.
    """
    total, score, trees = good + bad, np.zeros(len(cells)), []

    def grow(rows: np.ndarray, gradient: np.ndarray, weight: np.ndarray, left: int):
        g, h = gradient[rows].sum(), weight[rows].sum()
        best = (1e-6, None)
        for f in range(cells.shape[1]) if left else ():
            values = cells[rows, f]
            for limit in np.unique(values)[:-1]:
                low = values <= limit
                gl, hl = gradient[rows][low].sum(), weight[rows][low].sum()
                gain = gl**2 / (hl + 1) + (g - gl)**2 / (h - hl + 1) - g**2 / (h + 1)
                if gain > best[0]:
                    best = gain, (f, int(limit), rows[low], rows[~low])
        if best[1] is None:
            score[rows] += (value := float(rate * g / (h + 1)))
            return value
        f, limit, low, high = best[1]
        return f, limit, grow(low, gradient, weight, left - 1), grow(high, gradient, weight, left - 1)

    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        trees.append(grow(np.arange(len(cells)), good - total * p, total * p * (1 - p), depth))
    order = np.argsort(-score)
    share = np.cumsum(good[order]) / np.cumsum(total[order])
    kept = np.flatnonzero(share >= 0.98)
    return trees, float(score[order][kept[-1]]) if len(kept) else np.inf


def _score(trees: list, x: Column) -> Column:
    def value(tree) -> Column:
        if not isinstance(tree, tuple):
            return F.lit(tree)
        feature, limit, low, high = tree
        return F.when(x[FEATURES[feature]] <= limit, value(low)).otherwise(value(high))
    return sum(map(value, trees), F.lit(0.0))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Find personal data: all columns of the input, then ``base_spans`` and ``spans``.

    Both are arrays of (kind, start, stop), ordered by kind and start, in characters, the end
    exclusive; ``kind`` is a position in KINDS. ``spans`` also holds what the trees selected, as
    long as it overlaps no base span. A null or empty text has none. Input columns named like the
    result's two are replaced; repeated rows each give a row.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    strict = _proposed(docs.select(text.alias("text")), BASE, "strict")
    cells = [tuple(r) for r in
             strict.select(F.explode("strict").alias("x"))
             .groupBy(*(F.col(f"x.{f}") for f in FEATURES))
             .agg(F.count_if("x.valid"), F.count_if(~F.col("x.valid"))).collect()]
    place = lambda x: F.struct(x.kind.alias("kind"), x.start.alias("start"), x.stop.alias("stop"))
    kept = [c for c in docs.columns if c.lower() not in ("base_spans", "spans")]
    found = _proposed(docs.select(F.struct(*kept).alias("row"), text.alias("text")), BASE, "strict")
    found = found.withColumn("base_spans", F.transform(F.filter("strict", lambda x: x.valid), place))
    if cells:
        table = np.array(cells, float)
        trees, threshold = fit_trees(table[:, :-2], table[:, -2], table[:, -1])
        found = _proposed(found, WIDE, "wide")
        more = F.filter("wide", lambda x: (_score(trees, x) >= threshold) & ~F.exists(
            "base_spans", lambda b: (b.start < x.stop) & (x.start < b.stop)))
        found = found.withColumn("spans", F.array_sort(F.concat(
            "base_spans", F.transform(more, place))))
    else:
        found = found.withColumn("spans", F.col("base_spans"))
    return found.select("row.*", "base_spans", "spans")


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace every span of personal data by its kind in brackets; the columns stay.

    Overlapping spans become one replacement, named for the first of them. Null texts stay null.
    """
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(
        s.start.alias("start"), s.stop.alias("stop"), s.kind.alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        label = F.element_at(F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS)), s.kind + 1)
        piece = F.substring(F.col(text_col), acc.at + 1, s.start - acc.at)
        return F.when(s.start < acc.at, F.struct(
            F.greatest(acc.at, s.stop).alias("at"), acc.out.alias("out"))).otherwise(
            F.struct(s.stop.alias("at"), F.concat(acc.out, piece, label).alias("out")))

    def finish(acc: Column) -> Column:
        return F.concat(acc.out, F.substring(F.col(text_col), acc.at + 1, F.length(text_col)))

    found = find_personal_data(docs, text_col=text_col)
    clean = F.when(F.size("spans") > 0, F.aggregate(ordered, start, step, finish)).otherwise(
        F.col(text_col))
    return found.select(*(clean.alias(c) if c == text_col else F.col(c) for c in docs.columns))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document the number of base spans of each kind, their digest, and all spans as text."""
    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(
            ":", F.element_at(F.array(*map(F.lit, KINDS)), x.kind + 1), x.start, x.stop)), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("base_spans", lambda x: x.kind == kind)).cast("long")

    return find_personal_data(docs).select(
        "doc_id", *(number(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)), F.sha2(listed("base_spans"), 256).alias("base_sha256"),
        listed("spans").alias("spans"))
