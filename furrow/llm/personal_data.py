"""Finding and masking e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns find most of them. Looser candidates, such as phone numbers without a
country code, are decided by weak supervision: small labelers (a pattern, a list of known
codes and endings, the words around) vote on every candidate of the corpus or abstain.
Expectation maximisation estimates from the agreement of the votes how reliable each
labeler is, and the resulting probabilities train a logistic classifier of spans, which
also sees their form. Spans of the strict patterns are always kept.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from furrow.llm.texts import in_small_batches, saved, table

KINDS = ["email", "ip", "card", "phone"]
# A loose candidate is taken at this probability.
SURE = 0.9

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive runs keep the search linear on texts of digits only.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOOSE = {
    "email": re.compile(r"(?<![\w.])[\w.-]{1,64} ?(?:\(at\)|\[at\]| at ) ?[\w-]{1,64}(?: ?(?:\.|\(dot\)|\[dot\]| dot ) ?[\w-]{2,64}){1,4}"),
    "card": re.compile(r"(?<![\w.+-])[0-9]{4}(?:[ -]?[0-9]){9,15}(?![\w-])"),
    "phone": re.compile(r"(?<![\w.+-])(?:\([0-9]{2,5}\)|[0-9]{2,5})[ /.-][0-9]{2,5}(?:[ .-][0-9]{2,5}){1,3}(?![\w-])"),
}
# Words that announce each kind of data, in English, German, French and Spanish.
_AROUND = {
    "email": re.compile(r"\b(?:e-?mail|mail|write to|contact|kontakt|courriel|correo)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|amex|credit|karte|kreditkarte|carte|tarjeta)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|telephone|call|mobile|fax|telefon|anruf|téléphone|appelez|teléfono|llame)\b", re.I),
}
# Common domain endings, first digits of card networks, and trunk prefixes of phone numbers.
_KNOWN = {"email": ("com", "net", "org", "edu", "gov", "de", "fr", "es", "uk", "eu", "io"),
          "card": ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65"),
          "phone": ("00", "01", "02", "03", "04", "05", "06", "07", "08", "09", "800")}

_SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()),
                               StructField("end", LongType()), StructField("strict", BooleanType()),
                               StructField("signs", StringType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                   ("strict", pa.bool_()), ("signs", pa.string())]))


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the strict patterns: per kind leftmost and without overlap, ordered by kind and start."""
    found = []
    done, at = 0, text.find("@")
    while at >= 0:
        local = text[done:at]
        start = done + len(local.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append(("email", start, done))
        else:
            done = at + 1
        at = text.find("@", done)
    if not re.search("[0-9]", text):
        return found
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _signs(kind: str, text: str, start: int, end: int, strict: bool) -> str:
    """Votes of the labelers on a candidate (``+``, ``-``, or ``0``: abstains), then its form."""
    own, digits = text[start:end], _digits(text[start:end])
    before = text[max(0, start - 40):start]
    if kind == "card":
        pattern = "+" if 13 <= len(digits) <= 19 and luhn(digits) else "-"
    elif kind == "phone":
        pattern = "+" if strict or 9 <= len(digits) <= 12 else "-"
    else:
        pattern = "+" if strict or re.search(r"[(\[]", own) else "-"
    known = own.lower().endswith(_KNOWN["email"]) if kind == "email" else strict or digits.startswith(_KNOWN[kind])
    around = "+" if _AROUND[kind].search(before) else "0"
    groups = min(5, len(re.findall(r"\w+", own)))
    return f"{pattern}{'+' if known else '-'}{around}{groups}"


def candidates(text: str) -> list[dict]:
    """Strict spans, and loose candidates that touch none of them, with the labelers' votes."""
    strict = strict_spans(text)
    out = [{"kind": k, "start": a, "end": b, "strict": True, "signs": None if k == "ip" else _signs(k, text, a, b, True)}
           for k, a, b in strict]
    taken = sorted((a, b) for _, a, b in strict)
    digits = re.search("[0-9]", text)
    for kind, pattern in _LOOSE.items():
        if not (digits if kind != "email" else "at)" in text or "at]" in text or " dot " in text):
            continue
        for m in pattern.finditer(text):
            a, b = m.span()
            if not any(x < b and a < y for x, y in taken):
                out.append({"kind": kind, "start": a, "end": b, "strict": False, "signs": _signs(kind, text, a, b, False)})
                taken.append((a, b))
    return out


@F.arrow_udf(_SPANS)
def _candidates(text: pa.Array) -> pa.Array:
    return pa.array([candidates(t) for t in text.to_pylist()], _ARROW_SPANS)


def reliabilities(votes: list[str], counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that candidates with these votes are real, by expectation maximisation.

    Two hidden classes, each with its own vote distribution per labeler. It starts from the
    balance of the votes.
    """
    seen = np.array([[{"-": 0, "0": 1, "+": 2}[v] for v in vote] for vote in votes])
    real = np.array([(v.count("+") + 0.5) / (v.count("+") + v.count("-") + 1) for v in votes])
    for _ in range(rounds):
        odds = np.log((counts @ real + 1) / (counts @ (1 - real) + 1)) * np.ones(len(votes))
        for labeler in range(seen.shape[1]):
            one_hot = np.eye(3)[seen[:, labeler]]
            yes = (counts * real) @ one_hot + 0.5
            no = (counts * (1 - real)) @ one_hot + 0.5
            odds += np.log(yes / yes.sum() / (no / no.sum()))[seen[:, labeler]]
        real = 1 / (1 + np.exp(-odds.clip(-30, 30)))
    return real


def span_classifier(rows: list[tuple[str, str, int]]) -> dict[tuple[str, str], float]:
    """Probability of every (kind, signs), from how often each occurs in the corpus."""
    by_kind = defaultdict(list)
    for kind, signs, count in rows:
        by_kind[kind].append((signs, count))
    out = {}
    for kind, own in by_kind.items():
        signs, count = [s for s, _ in own], np.array([c for _, c in own], float)
        target = reliabilities([s[:-1] for s in signs], count)
        # One column for each value at each place of the signs.
        names = sorted({(i, c) for s in signs for i, c in enumerate(s)})
        x = np.array([[s[i] == c for i, c in names] for s in signs], float)
        weight, share = np.zeros(len(names)), count / count.sum()
        for _ in range(500):
            p = 1 / (1 + np.exp(-x @ weight))
            weight += 2 * (x.T @ (share * (target - p)) - 1e-4 * weight)
        out |= {(kind, s): float(v) for s, v in zip(signs, 1 / (1 + np.exp(-x @ weight)))}
    return out


def accepted_signs(spans: DataFrame) -> list[str]:
    """The ``kind:signs`` that the classifier accepts, learnt from all candidates of the corpus.

    ``spans`` has the candidates of each text. They are counted by kind and signs, of which
    there are at most a few hundred combinations, so what reaches the driver has a fixed bound.
    """
    counts = (spans.select(F.explode("spans").alias("s")).where("s.signs IS NOT NULL")
              .groupBy("s.kind", "s.signs").count().orderBy("kind", "signs").collect())
    return [f"{k}:{s}" for (k, s), p in span_classifier([tuple(r) for r in counts]).items() if p >= SURE]


def _taken(spans: str, accepted: list[str]) -> Column:
    order = F.create_map(*(F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)))
    kept = F.filter(spans, lambda s: s["strict"] | F.concat_ws(":", s["kind"], s["signs"]).isin(accepted))
    return F.transform(F.array_sort(F.transform(kept, lambda s: F.struct(
        order[s["kind"]], s["start"], s["end"], s["kind"].alias("kind"), s["strict"].alias("strict")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["strict"].alias("strict")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans``: kind, start and end (code points, end exclusive) and strict.

    Null texts are empty; ids may be null or repeated; further columns are ignored.
    """
    found = saved(in_small_batches(docs).select("doc_id", _candidates(F.coalesce("text", F.lit(""))).alias("spans")), "personal-data")
    return found.select("doc_id", _taken("spans", accepted_signs(found)).alias("spans"))


@F.arrow_udf(StringType())
def _masked(text: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for t, own in zip(text.to_pylist(), spans.to_pylist()):
        done, parts = 0, []
        for s in sorted(own or (), key=lambda s: (s["start"], -s["end"])):
            if s["start"] >= done:
                parts += [t[done:s["start"]], f"<{s['kind'].upper()}>"]
            done = max(done, s["end"])
        out.append(t if t is None else "".join(parts) + t[done:])
    return pa.array(out, pa.string())


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with personal data in ``text`` replaced by its kind, as ``<EMAIL>``.

    ``n_chars``, if there, is set to the new length. Null texts stay null.
    """
    text = F.coalesce("text", F.lit(""))
    accepted = accepted_signs(in_small_batches(docs).select(_candidates(text).alias("spans")))
    rows = docs.select(F.struct("*").alias("row"), _candidates(text).alias("spans"))
    new = rows.select("row", _masked("row.text", _taken("spans", accepted)).alias("new"))
    change = {"text": F.col("new"), "n_chars": F.char_length("new").cast("long")}
    return new.select(*(change.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the strict spans, and all spans."""
    strict = F.filter("spans", lambda s: s["strict"])

    def number(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(table(spark, data_dir, "documents")).select(
        "doc_id", *(number(k) for k in KINDS),
        F.sha2(_listed(strict), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
