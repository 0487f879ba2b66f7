"""Personal data in texts: exact formats, and further candidates chosen by boosted trees."""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.llm.common import stored

KINDS = ("email", "ip", "card", "phone")

#: The exact formats. Each finds the leftmost matches in a time that grows with the text only:
#: no match starts inside a run that was tried, and no group repeats without bound.
EXACT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@(?=[A-Za-z0-9-]++\.[A-Za-z0-9-])"
             r"[A-Za-z0-9.-]+?(?=\.?(?![A-Za-z0-9.-])|\.\.)",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
EXACT_VALID = {
    "email": "true",
    "ip": "forall(split(c.found, '[.]'), x -> coalesce(try_cast(x AS DECIMAL(38, 0)) <= 255, false))",
    "card": "luhn_check(regexp_replace(c.found, '[ -]', ''))",
    "phone": "char_length(regexp_replace(c.found, '[^0-9]', '')) BETWEEN 9 AND 15",
}

#: Looser forms: other separators, spelled-out signs, no country code.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]{1,63}"
             r"(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}){1,6}",
    "ip": r"(?<![0-9])[0-9]{1,3}(?: ?[.,] ?[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9](?:[ ._/-]{0,2}[0-9]){12,18}(?![0-9])",
    "phone": r"(?<![0-9])\(?[0-9](?:[ ()./-]{0,3}[0-9]){8,14}(?![0-9])",
}
#: What makes a loose candidate a positive example. No feature looks at these.
LOOSE_VALID = {
    "email": "c.found RLIKE '(?i)(com|org|net|edu|gov|info|[.)\\\\] ][a-z]{2})$'",
    "ip": "forall(split(c.found, ' ?[.,] ?'), x -> cast(x AS INT) <= 255) AND c.found NOT LIKE '%,%'",
    "card": "luhn_check(regexp_replace(c.found, '[^0-9]', ''))",
    "phone": "c.found RLIKE '[ ()./-]' AND char_length(regexp_replace(c.found, '[^0-9]', '')) BETWEEN 10 AND 12",
}
#: Format and context of a candidate, as small whole numbers, so that few combinations occur.
FEATURES = {
    "kind": "{kind}",
    "digits": "least(char_length(regexp_replace(c.found, '[^0-9]', '')), 20)",
    "separators": "least(char_length(regexp_replace(c.found, '[A-Za-z0-9]', '')), 12)",
    "groups": "least(size(split(c.found, '[^A-Za-z0-9]+')), 10)",
    "dots": "least(char_length(regexp_replace(c.found, '[^.]', '')), 6)",
    "bracket": "int(c.found RLIKE '[(\\\\[]')",
    "after_letter": "int(c.before RLIKE '[A-Za-z]$')",
    "after_sign": "int(c.before RLIKE '[-+.,/#$=:]$')",
    "after_number": "int(c.before RLIKE '[0-9][^0-9A-Za-z]{0,2}$')",
    "after_word": "int(c.before RLIKE '(?i)(mail|phone|tel|call|fax|mobile|card|visa|host|addr|ip)[^A-Za-z]*$')",
}
MARK, STAND_IN = "\ue000", "\ue001"


def matches(text: str, pattern: str) -> str:
    """SQL for all matches of a pattern, each with its place in code points and what stands before it.

    Matches are put between marks, and the text is split there.
    """
    row = "struct<start:int,end:int,before:string,found:string>"
    return f"""aggregate(split(regexp_replace({text}, r'({pattern})', '{MARK}$1{MARK}'), '{MARK}', -1),
        named_struct('at', 0, 'inside', false, 'before', '', 'out', cast(array() AS array<{row}>)),
        (s, p) -> named_struct('at', s.at + char_length(p), 'inside', NOT s.inside, 'before', right(p, 16), 'out',
            CASE WHEN s.inside THEN concat(s.out, array(named_struct('start', s.at, 'end', s.at + char_length(p),
                'before', s.before, 'found', p))) ELSE s.out END),
        s -> s.out)"""


def base_spans(text: str) -> str:
    """SQL for the valid matches of the exact formats, by kind and place."""
    return "concat(" + ", ".join(
        f"transform(filter({matches(text, EXACT[k])}, c -> {EXACT_VALID[k]}), "
        f"c -> named_struct('kind', {i}, 'start', c.start, 'end', c.end))" for i, k in enumerate(KINDS)) + ")"


def candidates(text: str) -> str:
    """SQL for the loose candidates with their features and whether they count as positive examples."""
    def row(i: int, kind: str) -> str:
        features = ", ".join(f"'{n}', {f.format(kind=i) if n == 'kind' else f}" for n, f in FEATURES.items())
        return f"named_struct('start', c.start, 'end', c.end, 'valid', int({LOOSE_VALID[kind]}), {features})"
    return "concat(" + ", ".join(f"transform({matches(text, LOOSE[k])}, c -> {row(i, k)})"
                                 for i, k in enumerate(KINDS)) + ")"


def tree_sql(description: str) -> str:
    """A decision tree's printed rules as nested SQL conditions over a candidate ``c``."""
    names = list(FEATURES)
    out = re.sub(r"If \(feature (\d+) <= (\S+)\)", lambda m: f"(CASE WHEN c.{names[int(m[1])]} <= {m[2]} THEN",
                 description.split("\n", 1)[1])
    out = re.sub(r"Else \(feature \d+ > \S+\)", "ELSE", out)
    lines, open_at, done = [x for x in out.split("\n") if x.strip()], [], []
    for line in lines:
        depth = len(line) - len(line.lstrip())
        while open_at and (depth < open_at[-1] or depth == open_at[-1] and "ELSE" not in line):
            done.append("END)")
            open_at.pop()
        done.append(re.sub(r"Predict: (\S+)", r"double('\1')", line.strip()))
        if "CASE" in line:
            open_at.append(depth)
    return " ".join(done + ["END)"] * len(open_at))


def boosted_score(model: GBTClassificationModel) -> str:
    """The model's probability of a candidate ``c``, as SQL."""
    total = " + ".join(f"{w} * {tree_sql(t.toDebugString)}" for t, w in zip(model.trees, model.treeWeights, strict=True))
    return f"1 / (1 + exp(-2 * ({total})))"


def learn_selection(found: DataFrame, precision: float, trees: int, depth: int) -> str:
    """Train on all candidates and return SQL that selects a candidate ``c``.

    Candidates with equal features are one weighted row. Two thirds of the
    documents train the trees; on the others the lowest threshold is taken for each
    kind at which the share of positive examples reaches ``precision``.
    """
    names = list(FEATURES)
    rows = stored(found.select(F.expr("fold < 2").alias("training"), F.explode("candidates").alias("c"))
                  .groupBy("training", *[F.col(f"c.{n}").alias(n) for n in ["valid", *names]])
                  .agg(F.count("*").cast("double").alias("weight")), "candidate-features")
    if rows.where("training").select("valid").distinct().count() < 2:
        return "false"
    table = VectorAssembler(inputCols=names, outputCol="features").transform(rows.where("training"))
    model = GBTClassifier(labelCol="valid", weightCol="weight", maxIter=trees, maxDepth=depth, seed=7,
                          checkpointInterval=-1).fit(table.coalesce(4))
    score = boosted_score(model)
    steps = [k / 20 for k in range(10, 20)]
    checked = rows.where("NOT training").select(F.struct(*names).alias("c"), "valid", "weight").select(
        "c.kind", "valid", "weight", F.expr(score).alias("score")).groupBy("kind").agg(*[
            (F.sum(F.when(F.col("score") >= s, F.col("valid") * F.col("weight")))
             / F.sum(F.when(F.col("score") >= s, F.col("weight")))).alias(str(k)) for k, s in enumerate(steps)])
    chosen = [(r["kind"], next((s for k, s in enumerate(steps) if (r[str(k)] or 0) >= precision), None))
              for r in checked.collect()]
    return " OR ".join(f"c.kind = {kind} AND {score} >= {s}" for kind, s in chosen if s is not None) or "false"


def find_personal_data(docs: DataFrame, precision: float = 0.95, trees: int = 10, depth: int = 4,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find e-mail addresses, IP addresses, card numbers and phone numbers in every whole text.

    Exact formats are always reported. Looser patterns propose further candidates,
    which may overlap; boosted trees score their format and context, and those above
    their kind's calibrated threshold are added where no reported span lies.

    Returns one row per document: its id, ``base`` and ``spans`` (all, the base ones
    included), both arrays of ``kind``, ``start`` and ``end`` in code points, ordered by kind
    and place. Null and empty texts have none.
    """
    text = F.translate(F.coalesce(F.col(text_column).cast("string"), F.lit("")), MARK, STAND_IN)
    found = stored(docs.select(F.col(id_column).alias("id"), F.pmod(F.xxhash64(id_column), F.lit(3)).alias("fold"),
                               text.alias("t"))
                   .select("id", "fold", F.expr(base_spans("t")).alias("base"), F.expr(candidates("t")).alias("candidates")),
                   "personal-data")
    selection = learn_selection(found, precision, trees, depth)
    added = f"""aggregate(filter(candidates, c -> {selection}), base, (taken, c) -> CASE
        WHEN exists(taken, x -> x.start < c.end AND c.start < x.end) THEN taken
        ELSE concat(taken, array(named_struct('kind', c.kind, 'start', c.start, 'end', c.end))) END)"""
    named = "x -> named_struct('kind', element_at(array('" + "','".join(KINDS) + "'), x.kind + 1), 'start', x.start, 'end', x.end)"
    return found.select(F.col("id").alias(id_column), F.expr(f"transform(base, {named})").alias("base"),
                        F.expr(f"transform(array_sort({added}), {named})").alias("spans"))


def redact(text: str, spans: str) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the last counts."""
    return F.expr(f"""aggregate(reverse(array_sort(transform({spans}, x -> named_struct('start', x.start, 'end', x.end, 'kind', x.kind)))),
        named_struct('t', {text}, 'limit', char_length({text})),
        (s, x) -> CASE WHEN x.end > s.limit THEN s ELSE named_struct(
            't', concat(left(s.t, x.start), '[', upper(x.kind), ']', substring(s.t, x.end + 1)), 'limit', x.start) END,
        s -> s.t)""")
