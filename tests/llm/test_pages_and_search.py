"""Main texts of pages, ranked search and token alignment, against plain Python versions on small made-up rows."""

import hashlib
import math
import os
import re
from collections import Counter

import pytest
import sentencepiece
from conftest import data_dir, rows
from tokenizers import Tokenizer

from ontoloom.llm import jobs, lexical_search, main_text, token_alignment

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LONG = "A paragraph of the article that is long enough to be told from a menu, with some more words in it."


@pytest.mark.parametrize("html, text", [
    ("", ""),
    ("just text &lt;b&gt; here", "just text <b> here"),
    ("<p>a<p>b  c\n d<div>e</div>", "a\n\nb c d\n\ne"),
    (f"<nav><a>Home</a></nav><article><h1>T</h1><p>x<br>y</p></article><footer>{LONG}</footer>", "T\n\nx y"),
    (f"<script>var a = '</p><p>{LONG}';</script><main><p>Kept.</p></main><aside>{LONG}</aside>", "Kept."),
    (f"<article><p>{LONG}</p><form>{LONG}</form></article><div id='comments'><article>{LONG}{LONG}</article></div>", LONG),
    (f"<body class='has-sidebar'><div class='cookieNotice'>{LONG}</div><section><p>{LONG}</section><section><h2>Next</h2><p>{LONG}</section>",
     f"{LONG}\n\nNext\n\n{LONG}"),
    (f"<div><p>{LONG}</p><p>{LONG}</p></div><div><a href=a>More</a> <a href=b>of it</a></div>", f"{LONG}\n\n{LONG}"),
    ("<article><table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul><!-- f --></article>", "a b\n\nc\n\nd\n\ne"),
    ("<p title='it&quot;s > here' class=x'>a</p><p hidden>b</p><p style='display: none'>c</p>", "a"),
])
def test_main_text(html, text):
    assert main_text.main_text(html) == text


@pytest.mark.parametrize("html", ["<div>" * 30_000, "<!--" * 30_000, '<a b="' * 30_000, "<b>" * 3_000 + "<p>" * 3_000, "<" * 100_000, "</p>" * 30_000])
def test_broken_pages_end_in_good_time(html):
    assert main_text.main_text(html) == ("<" * 100_000 if html.startswith("<<") else "")


def test_page_texts_of_a_table(spark, tmp_out):
    pages = [(1, "u", "<p>a &amp; b</p>"), (2, None, None), (3, "v", ""), (3, "v", "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_out}/pages.parquet")
    found = jobs.page_texts(spark, tmp_out)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(found.drop("url").collect()) == [(1, "a & b", 5), (2, "", 0), (3, "", 0), (3, "", 0)]


def brute_ranking(documents, queries, k):
    fold = lambda text: WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    held = [(i, Counter(fold(text))) for i, text in documents]
    held = [(i, terms) for i, terms in held if terms]
    n, words, having = len(held), sum(sum(t.values()) for _, t in held), Counter(w for _, t in held for w in t)
    out = []
    for item, text in set(queries):
        scores = []
        for i, terms in held:
            m = 75 + 25 * sum(terms.values()) * n // words
            weight = lambda w: math.floor(1000 * math.log((2 * n + 2) / (2 * having[w] + 1)))
            scores.append((-sum(weight(w) * (10**9 * terms[w] // (1000 * terms[w] + 12 * m)) for w in fold(text)), i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k]) if s < 0]
    return sorted(out)


@pytest.mark.parametrize("block", [7, 8192])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(lexical_search, "GROUP_CHARACTERS", 60)
    words = "ant bee cat dog eel fox gnu hen".split()
    documents = [(i, " ".join(words[(i * j) % (3 + i % 6)] for j in range(1, 2 + i % 17))) for i in range(150)]
    documents += [(-1, None), (-2, ""), (-3, "?! -"), (900, "ÄNT cat " * 500), (5, "Ant ant"), (5, "Ant ant")]
    queries = [(1, "ant, BEE cat dog"), (2, "fox fox fox hen"), (3, "nothing known"), (4, None), (5, ""), (6, "änt"), (1, "ant, BEE cat dog"), (7, "gnu")]
    found = lexical_search.rank_documents(
        spark.createDataFrame(documents, "doc_id long, text string").withColumn("query", lexical_search.F.lit(1)).repartition(3),
        spark.createDataFrame(queries, "item_id long, text string"), k=5)
    assert rows(found) == brute_ranking(documents, [q for q in queries if q[1]], 5)


def test_ranking_of_nothing(spark):
    documents, queries = spark.createDataFrame([(1, "ant")], "doc_id long, text string"), spark.createDataFrame([(1, "ant")], "item_id long, text string")
    assert lexical_search.rank_documents(documents.where("false"), queries).count() == 0
    assert lexical_search.rank_documents(documents, queries.where("false")).count() == 0


def brute_alignment(documents, folder):
    a = Tokenizer.from_file(os.path.join(folder, jobs.TOKENIZER))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, jobs.PIECES))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(c): c for c in printable} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in printable)}
    tokens = []
    for i, text in documents:
        encoded = a.encode(" " + (text or ""), add_special_tokens=False)
        left = [(t, bytes(byte[c] for c in s)) for t, s in zip(encoded.ids, encoded.tokens)]
        right = [(t, bytes([int(p[3:5], 16)]) if b.is_byte(t) else p.replace("▁", " ").encode()) for t, p in ((t, b.id_to_piece(t)) for t in b.encode(text or ""))]
        same = text and b"".join(x for _, x in left) == b"".join(x for _, x in right) == (" " + text).encode()
        spans = []
        for side in (left, right) if same else ([], []):
            ends = [sum(len(x) for _, x in side[: k + 1]) for k in range(len(side))]
            spans.append([(t, e - len(x), e) for (t, x), e in zip(side, ends)])
        links = [(s, t) for s, b1, e1 in spans[0] for t, b2, e2 in spans[1] if b1 < e2 and b2 < e1]
        begin, groups = 0, []
        for end in sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]}):
            groups.append("|".join(",".join(str(t) for t, b1, e in side if begin <= b1 < end) for side in spans))
            begin = end
        tokens.append((i, len(spans[0]), len(spans[1]), groups, links))
    count = Counter(pair for *_, links in tokens for pair in set(links))
    most = {s: max(n for (x, _), n in count.items() if x == s) for s, _ in count}
    return sorted(
        (i, n_a, n_b, len(groups), len(links), sum(count[p] == most[p[0]] for p in links), sum(count[p] for p in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for i, n_a, n_b, groups, links in tokens)


def test_alignment_equals_comparing_all_token_pairs(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 300)
    monkeypatch.setattr(token_alignment, "RUN_PAIRS", 8)
    monkeypatch.setattr(token_alignment, "MERGE_PAIRS", 20)
    documents = [(1, "The quick brown fox"), (2, None), (3, ""), (4, " "), (5, "tabs\tand\n\nlines  here"), (6, "naïve 東京 ▁ x y <|endoftext|> <s>"),
                 (7, "a\x00b"), (8, "The quick brown fox"), (8, "The quick brown fox"), (9, "The theory of unquestionably long words, again and again. " * 20)]
    documents += [(10 + i, f"The fox number {i} met {'a' * i}") for i in range(30)]
    frame = spark.createDataFrame(documents, "doc_id long, text string").repartition(2)
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in (jobs.TOKENIZER, jobs.PIECES)]
    assert rows(token_alignment.token_links(frame, *paths, parts=3)) == brute_alignment(documents, folder)
    assert token_alignment.token_links(frame.where("false"), *paths).count() == 0


def test_search_and_alignment_of_tables_with_odd_rows(spark):
    folder = data_dir("odd")
    documents = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert jobs.aligned_tokens(spark, folder).count() == documents
    assert jobs.benchmark_search(spark, folder).columns == ["item_id", "rank", "doc_id", "score"]
