"""Aligned tokens against the two libraries and plain loops. The texts are made up."""

import base64
import hashlib
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dostavka.llm.common import tokenizer_file
from dostavka.llm.token_alignment import aligned_documents, link_tokens

FILES = [tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")]


def made_texts() -> list[str | None]:
    rng = random.Random(4)
    parts = ["the", " ", "  ", "\n", "\t", "});\r\n", "Übung", "İ", "12345", "don't", "…", "　", "漢字", "x", "\x00", "🙂", ".", "<s>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(400)]
    texts += [" ".join(rng.choices(["rain", "raining", "The", "(a)", "b,"], k=80)) for _ in range(90)]
    texts += [None, "", " ", "\n", "\nx", "a▁b", "<|endoftext|> </s> end", "word " * 30000, "z" * 3000, texts[0], texts[0]]
    return texts


def token_bytes(texts):
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as lines:  # the same ids with their bytes
        bytes_of = {int(i): base64.b64decode(t) for t, i in map(bytes.split, lines)}
    for text in texts:
        if not text:
            yield [], []
            continue
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        bytes_a = [bytes_of[i] for i in ids_a]
        pieces = [b.id_to_piece(i) for i in ids_b]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, pieces)]
        whole = (" " + text).encode()
        if b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            yield [], []
        else:
            yield list(zip(ids_a, map(len, bytes_a))), list(zip(ids_b, map(len, bytes_b)))


def expected(texts):
    found, corpus, documents = [], Counter(), Counter()
    for a, b in token_bytes(texts):
        spans = []
        for tokens in (a, b):
            at, out = 0, []
            for token, size in tokens:
                out.append((token, at, at + size))
                at += size
            spans.append(out)
        a, b = spans
        links, j = [], 0
        for x, start, end in a:
            while b[j][2] <= start:
                j += 1
            k = j
            while k < len(b) and b[k][1] < end:
                links.append((x, b[k][0]))
                k += 1
        cuts = sorted({s[2] for s in a} & {s[2] for s in b})
        groups, i, j = [], 0, 0
        for cut in cuts:
            left, right = [], []
            while i < len(a) and a[i][2] <= cut:
                left.append(str(a[i][0]))
                i += 1
            while j < len(b) and b[j][2] <= cut:
                right.append(str(b[j][0]))
                j += 1
            groups.append(",".join(left) + "|" + ",".join(right))
        found.append((len(a), len(b), links, groups))
        corpus.update(links)
        documents.update(set(links))
    most = {}
    for (_, b), n in corpus.items():
        most[b] = max(most.get(b, 0), n)
    rows = []
    for n_a, n_b, links, groups in found:
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        best = sum(corpus[link] == most[link[1]] for link in links)
        rows.append((n_a, n_b, len(groups), len(links), best, sum(corpus[link] for link in links), digest))
    return rows, {(*p, documents[p], n, n == most[p[1]]) for p, n in corpus.items()}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, "p") for i, t in enumerate(made_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, block int, pair string").repartition(4)


def test_alignment_equals_plain_loops(docs):
    rows, pairs = expected(made_texts())
    found, found_pairs = aligned_documents(docs, *FILES)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == dict(enumerate(rows))
    assert {tuple(r) for r in found_pairs.collect()} == pairs


def test_blocks_dont_change_counts(docs):
    def counts(block_links):
        return dict(link_tokens(docs, *FILES, block_links=block_links)[1].groupBy("pair").sum("links").collect())

    assert counts(500) == counts(3_000_000)


def test_no_documents(docs):
    found, pairs = aligned_documents(docs.limit(0), *FILES)
    assert found.count() == 0 and pairs.count() == 0
