"""Passages of benchmark items in documents, by a suffix automaton of the items.

The automaton of all items reads a document word by word and always knows the longest run of
words, ending at the current one, that stands in any item. Runs of a window's length or more are
matches; an item shorter than a window matches as a whole. So each word costs a few lookups,
however many items there are.

Items are few against a corpus, but their number isn't fixed: they are dealt over automata of a
bounded size, and documents pass through one after the other.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dostavka.llm.common import held, map_texts, read, stored

#: Lower-cased ASCII letters, digits and everything outside ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SPAN = "struct<first: int, last: int, start: long, end: long>"


class ItemAutomaton:
    """Suffix automaton of several word sequences.

    A state stands for runs of words that end at the same places of the items. ``size`` is the
    length of its longest run, ``link`` the state of the longest shorter run that ends elsewhere
    too, ``step`` leads to the state of the run with one more word.
    """

    def __init__(self, items: Iterable[tuple[object, str]], window: int):
        self.window = window
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.size = [-1], [0]
        texts = [(item, WORD.findall(text.encode().lower())) for item, text in items]
        for _, words in texts:
            last = 0
            for word in words:
                last = self.extend(last, word)
        self.mark(texts)

    def state(self, step: dict[bytes, int], link: int, size: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.size.append(size)
        return len(self.size) - 1

    def split(self, before: int, word: bytes) -> int:
        """The state whose longest run is that of ``before`` and ``word``; made if there is none."""
        after = self.step[before][word]
        if self.size[after] == self.size[before] + 1:
            return after
        own = self.state(dict(self.step[after]), self.link[after], self.size[before] + 1)
        self.link[after] = own
        while before >= 0 and self.step[before].get(word) == after:
            self.step[before][word] = own
            before = self.link[before]
        return own

    def extend(self, last: int, word: bytes) -> int:
        """Add ``word`` behind the run of state ``last``, which ends an item's first words."""
        if word in self.step[last]:
            return self.split(last, word)
        new = self.state({}, 0, self.size[last] + 1)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self.split(last, word)
        return new

    def mark(self, texts: list[tuple[object, list[bytes]]]) -> None:
        """Note for each state where its last window's run is, and which short items end there."""
        self.items: dict[int, list] = defaultdict(list)
        self.short: dict[int, tuple[int, list]] = {}
        self.home, self.ending = [-1] * len(self.size), [-1] * len(self.size)
        by_size = sorted(range(1, len(self.size)), key=self.size.__getitem__)
        for state in by_size:
            above = self.home[self.link[state]]
            self.home[state] = above if above >= 0 or self.size[state] < self.window else state
        for item, words in texts:
            state = 0
            homes = {}
            for word in words:
                state = self.step[state][word]
                homes[self.home[state]] = None
            if len(words) >= self.window:
                for home in homes:
                    if home >= 0:
                        self.items[home].append(item)
            elif words:
                self.short.setdefault(state, (len(words), []))[1].append(item)
        for state in by_size:
            self.ending[state] = state if state in self.short else self.ending[self.link[state]]

    def matches(self, words: Iterable[re.Match]) -> tuple[int, list[tuple[int, int, int, int]], set]:
        """The number of words, the joined spans of matched ones (first and last word, start and
        end byte) and the matched items."""
        step, link, size, home, ending = self.step, self.link, self.size, self.home, self.ending
        window, state, length, at = self.window, 0, 0, -1
        runs: list[list[int]] = []
        homes, items = set(), set()
        for at, match in enumerate(words):
            word = match[0]
            after = step[state].get(word)
            if after is None:
                while after is None and state:
                    state = link[state]
                    length = size[state]
                    after = step[state].get(word)
                if after is None:
                    continue
            state = after
            length += 1
            longest = 0
            if length >= window:
                longest = length
                homes.add(home[state])
            short = ending[state]
            while short >= 0:
                words_of, ids = self.short[short]
                if words_of <= length:
                    longest = max(longest, words_of)
                    items.update(ids)
                short = ending[link[short]]
            if longest:
                first = at - longest + 1
                while runs and runs[-1][1] >= first - 1:
                    first = min(first, runs.pop()[0])
                runs.append([first, at])
        for state in homes:
            items.update(self.items[state])
        return at + 1, runs, items


def spans_of(text: bytes, runs: list[list[int]]) -> list[dict[str, int]]:
    """``runs`` of words with the bytes of ``text`` that they take up."""
    out, left = [], iter(runs)
    run = next(left, None)
    for at, match in enumerate(WORD.finditer(text) if runs else ()):
        if at == run[0]:
            start = match.start()
        if at == run[1]:
            out.append({"first": run[0], "last": run[1], "start": start, "end": match.end()})
            run = next(left, None)
            if run is None:
                break
    return out


def joined_spans(spans: Column) -> Column:
    """``spans`` of several automata in order, those that overlap or touch made one."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        apart = (F.size(done) == 0) | (span["first"] > F.try_element_at(done, F.lit(-1))["last"] + 1)
        both = F.struct(
            last["first"].alias("first"),
            F.greatest(last["last"], span["last"]).alias("last"),
            last["start"].alias("start"),
            F.greatest(last["end"], span["end"]).alias("end"),
        )
        longer = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(both))
        return F.when(apart, F.concat(done, F.array(span))).otherwise(longer)

    return F.aggregate(F.array_sort(spans), F.array().cast(f"array<{SPAN}>"), add)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    keep: list[str] | None = None,
    most_words: int = 200_000,
) -> DataFrame:
    """Columns ``keep`` (default: doc_id) of every row of ``docs``, and what its whole text shares
    with the items of ``benchmark`` (item_id, text).

    - n_words: words, that is runs of letters, digits and characters outside ASCII; A-Z count as a-z
    - spans: matched runs of ``window`` words or more, or whole items of fewer, joined where they
      touch: first and last word, start and end byte
    - items: ids of the items that they come from, as strings, in no order

    Null texts and texts without a word match nothing, nor do such items. Items that share an id
    are named once; those without one match, but aren't named. One automaton holds the items of about ``most_words`` words; one for each such part
    of the benchmark reads all documents.
    """
    keep = ["doc_id"] if keep is None else keep
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item"), "text")
    words = F.regexp_count(F.col("text"), F.lit("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"))
    total = items.agg(F.sum(words)).first()[0] or 0
    parts = int(total // most_words) + 1
    items = items.withColumn("part", F.pmod(F.xxhash64("item", "text"), F.lit(parts)))
    kept, made = [f"__{i}" for i in range(len(keep))], []
    found = docs.select(*[F.col(c).alias(k) for c, k in zip(keep, kept)], "text")
    for part in range(parts):
        # Bounded by most_words; the only rows that reach the driver.
        chosen = [tuple(r) for r in items.where(F.col("part") == part).select("item", "text").collect()]
        last = part == parts - 1
        found = with_matches(found, sorted(chosen), window, [*kept, *made, *([] if last else ["text"])], part)
        made += [f"n_{part}", f"spans_{part}", f"items_{part}"]
        if not last:
            found = stored(found, "benchmark-matches")
    return found.select(
        *[F.col(k).alias(c) for k, c in zip(kept, keep)],
        F.col("n_0").alias("n_words"),
        joined_spans(F.concat(*[f"spans_{i}" for i in range(parts)])).alias("spans"),
        F.array_distinct(F.array_compact(F.concat(*[f"items_{i}" for i in range(parts)]))).alias("items"),
    )


def with_matches(docs: DataFrame, items: list[tuple[str, str]], window: int, keep: list[str], part: int) -> DataFrame:
    """``docs`` with the matches of one automaton in columns that end in ``part``."""

    def make():
        automaton = held(("items", window, hash(tuple(items))), lambda: ItemAutomaton(items, window))

        def columns(texts: list[bytes | None]) -> dict[str, list]:
            sizes, spans, names = [], [], []
            for text in texts:
                text = (text or b"").lower()
                n_words, runs, matched = automaton.matches(WORD.finditer(text))
                sizes.append(n_words)
                spans.append(spans_of(text, runs))
                names.append(list(matched))
            return {f"n_{part}": sizes, f"spans_{part}": spans, f"items_{part}": names}

        return columns

    schema = f"n_{part} long, spans_{part} array<{SPAN}>, items_{part} array<string>"
    return map_texts(docs, schema, make, keep)


def matched_words(spans: Column) -> Column:
    """How many words ``spans`` cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def without_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, most_share: float = 0.5
) -> DataFrame:
    """``docs`` without the benchmark passages in their texts.

    A document of which passages make up more than ``most_share`` of the words is left out; from
    the others the passages are cut, and all else stays as it is. Columns stay as they are.
    """
    found = benchmark_matches(docs, benchmark, window, docs.columns)
    data = F.col("text").cast("binary")

    def cut(done: Column, span: Column) -> Column:
        piece = F.substring(data, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.struct(F.concat(done["text"], piece).alias("text"), span["end"].alias("at"))

    start = F.struct(F.lit(b"").alias("text"), F.lit(0).cast("long").alias("at"))
    rest = F.aggregate(
        "spans", start, cut, lambda d: F.concat(d["text"], F.substring(data, (d["at"] + 1).cast("int"), F.length(data)))
    )
    clean = F.when(F.size("spans") == 0, F.col("text")).otherwise(rest.cast("string"))
    kept = found.where(matched_words(F.col("spans")) <= most_share * F.col("n_words"))
    return kept.withColumn("text", clean).select(docs.columns)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of the table ``benchmark``, and in
    passages of how many items."""
    found = benchmark_matches(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    items = F.array_sort("items")
    return found.select(
        "doc_id",
        "n_words",
        matched_words(F.col("spans")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
