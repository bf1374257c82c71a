"""Toxicity of texts by a weighted lexicon that is learned from labelled documents.

Texts are folded first: lower case, look-alike letters of other scripts and
digits that stand for letters become plain letters.  An Aho-Corasick automaton
then finds all lexicon terms, which are beginnings of words, in one pass.  Terms
inside an exception phrase do not count.  The summed weight, relative to the
length of the text, gives the score.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskspark.llm.columns import with_text_columns

TRAINING_DOCUMENTS = 20_000
MIN_TERM_DOCUMENTS = (2, 4)  # of few toxic documents, and of TOXIC_PER_DOCUMENT times as many or more
TOXIC_PER_DOCUMENT = 20
MIN_WEIGHT = 3.0
TERM_LETTERS = (4, 16)
MIN_EXCEPTION_DOCUMENTS = 3

# Letters of other scripts that look like Latin ones, and signs used in place of letters.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p",
    "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
    "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s",
}
_FOLD = ({i: " " for i in range(128) if not chr(i).isalnum()} | {ord(c): " " for c in "«»“”„‘’…–—¿¡ "}
         | {0xFF41 + i: chr(97 + i) for i in range(26)} | {ord(a): b for a, b in LOOK_ALIKES.items()})


def fold(text: str) -> str:
    """Lower-case words between single characters of space, look-alikes made plain."""
    return f" {' '.join(text.lower().translate(_FOLD).split())} "


@dataclass
class Lexicon:
    """Term weights, exception phrases, and the logistic curve over weight by length."""
    terms: dict[str, float] = field(default_factory=dict)
    exceptions: list[str] = field(default_factory=list)
    slope: float = 0.0
    bias: float = -math.inf

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            found.add_word(" " + term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 1, None))
        if len(found):
            found.make_automaton()
        return found


def _term_hits(folded: str, automaton: ahocorasick.Automaton) -> list[tuple[int, float]]:
    """(place, weight) of the longest term at each word that no exception phrase covers."""
    if not len(automaton):
        return []
    hits, spared = {}, []
    for end, (length, weight) in automaton.iter(folded):
        if weight is None:
            spared.append((end - length, end))
        else:
            hits[end - length] = weight
    return [(at, w) for at, w in hits.items() if not any(a <= at < b for a, b in spared)]


def _weight_by_length(folded: str, automaton: ahocorasick.Automaton) -> float:
    """Weight of the terms per hundred words; a hundred words are added for short texts."""
    total = sum(w for _, w in _term_hits(folded, automaton))
    return math.log1p(100 * total / (100 + folded.count(" "))) if total else 0.0


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Lexicon from rows of (text, toxic), which the caller has bounded.

    Terms are word beginnings that far more toxic than other documents hold.
    Without rows of both labels the lexicon is empty and all scores are 0.  Null
    texts count as empty, rows with a null label are left out.
    """
    rows = (labelled.where("toxic is not null").selectExpr("text", "cast(toxic as int) toxic")
            .dropDuplicates().persist(StorageLevel.DISK_ONLY))
    sizes = dict(rows.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Lexicon()
    counts = _document_counts(rows, _beginnings)
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    low, high = MIN_TERM_DOCUMENTS
    least = min(high, max(low, toxic // TOXIC_PER_DOCUMENT))
    found = {term: (n, w) for term, n, w in counts.where(F.col("toxic") >= least)
             .select("term", "toxic", weight.alias("weight")).where(F.col("weight") >= MIN_WEIGHT).collect()}
    places = {term: i for i, term in enumerate(found)}

    def held(texts: Iterator[bytes]) -> list[pa.Array]:
        return [pa.array([[places[x] for x in _beginnings(fold(t.decode())) if x in places] for t in texts],
                         pa.list_(pa.int32()))]

    of_toxic = with_text_columns(rows.where("toxic = 1"), "held array<int>", held, keep=[]).collect()
    lexicon = Lexicon(_covering_terms(found, [r.held for r in of_toxic], least))

    automaton = lexicon.automaton
    phrases = _document_counts(rows, lambda folded: _phrases(folded, automaton()))
    lexicon.exceptions = sorted(r.term for r in phrases.where(
        (F.col("toxic") == 0) & (F.col("clean") >= MIN_EXCEPTION_DOCUMENTS)).collect())

    values = _weights(rows, lexicon, ["toxic"]).collect()
    rows.unpersist()
    lexicon.slope, lexicon.bias = _logistic(np.array([r.weight for r in values]), np.array([r.toxic for r in values]))
    return lexicon


def _document_counts(rows: DataFrame, terms_of) -> DataFrame:
    """(term, toxic, clean): in how many documents of each label a term stands."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                by[label == 1].update(terms_of(fold(text.as_py() or "")))
        terms = list(by[0] | by[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string())] + [pa.array([by[i][t] for t in terms], pa.int64()) for i in (1, 0)],
            ["term", "toxic", "clean"])

    return (rows.mapInArrow(count, "term string, toxic bigint, clean bigint")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _beginnings(folded: str) -> set[str]:
    least, most = TERM_LETTERS
    return {word[:n] for word in set(folded.split()) for n in range(least, min(len(word), most) + 1)}


def _phrases(folded: str, automaton: ahocorasick.Automaton) -> set[str]:
    """Each word that a term begins, with the word before it and with the word after it."""
    found = set()
    for at, _ in _term_hits(folded, automaton):
        after = folded[at + 1:at + 80].split()[:2]
        before = folded[max(0, at - 40):at + 1].split()[-1:]
        found |= {" ".join(after), " ".join(before + after[:1])}
    return {p for p in found if " " in p}


def _covering_terms(found: dict[str, tuple[int, float]], documents: list[list[int]], least: int) -> dict[str, float]:
    """Fewest terms, most common first, that leave hardly a toxic document without three of them.

    Words that toxic documents share only because they are copies of one text
    are left out that way.  ``documents`` holds the places in ``found`` of each
    toxic document's terms; a term must add to ``least`` of them.  Of beginnings
    equally common the longest counts.
    """
    terms, holders = list(found), defaultdict(list)
    for number, held in enumerate(documents):
        for i in held:
            holders[i].append(number)
    open_count = {i: len(x) for i, x in holders.items()}
    covered, kept = Counter(), {}
    while open_count:
        best = max(open_count, key=lambda i: (open_count[i], len(terms[i]), terms[i]))
        if open_count[best] < least:
            break
        kept[terms[best]] = found[terms[best]][1]
        for number in holders[best]:
            covered[number] += 1
            if covered[number] == 3:
                for i in documents[number]:
                    if i in open_count:
                        open_count[i] -= 1
        for i in [i for i in open_count if terms[i].startswith(terms[best]) or terms[best].startswith(terms[i])]:
            del open_count[i]
    return kept


def _weights(docs: DataFrame, lexicon: Lexicon, keep: list[str] | None) -> DataFrame:
    def weigh(texts: Iterator[bytes]) -> list[pa.Array]:
        automaton = lexicon.automaton()
        return [pa.array([_weight_by_length(fold(t.decode()), automaton) for t in texts], pa.float64())]

    return with_text_columns(docs, "weight double", weigh, keep)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and bias of a logistic curve, fitted by Newton steps with a light ridge; labels weigh alike."""
    rows = np.stack([x, np.ones(len(x))], axis=1)
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y != 1).sum()))
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-rows @ beta))
        slope = rows.T @ (share * (y - p)) - 1e-4 * beta
        curve = (rows * (share * p * (1 - p))[:, None]).T @ rows + 1e-4 * np.eye(2)
        beta = beta + np.linalg.solve(curve, slope)
    return float(beta[0]), float(beta[1])


def score_toxicity(docs: DataFrame, lexicon: Lexicon, keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of ``docs`` (all by default) with ``score``, from 0 to 1.

    Whole texts are scored, each row by itself.  A null or empty text has no
    terms and gets the lowest score.  A column named score is replaced.
    """
    def score(texts: Iterator[bytes]) -> list[pa.Array]:
        automaton = lexicon.automaton()
        weights = np.array([_weight_by_length(fold(t.decode()), automaton) for t in texts])
        with np.errstate(over="ignore"):
            return [pa.array(1 / (1 + np.exp(-(lexicon.slope * weights + lexicon.bias))))]

    return with_text_columns(docs, "score double", score, keep)


def training_rows(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_DOCUMENTS) -> DataFrame:
    """(text, toxic) of at most ``rows`` labelled documents, chosen by a hash of doc_id."""
    chosen = (labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
