"""Archives, chat, pages, near duplicates, benchmark passages and tokens, against brute force or round trips."""

import hashlib
import io
import os
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from churnlens.llm import byte_bpe, chat, html_text, postings, simhash, warc
from churnlens.llm.jobs import rank_file


def test_archives_round_trip_with_revisits(spark, tmp_path):
    long, other = b"long text " * 200, b"other text " * 200
    rows = [(1, "http://a/ b", bytearray(long)), (2, None, bytearray(long)), (3, "http://c", bytearray(b"short")),
            (4, "http://d", bytearray(b"short")), (5, "http://e", None), (6, "http://f", bytearray(os.urandom(3 << 20))),
            (7, "http://g", bytearray(other))]
    pages = spark.createDataFrame(rows, "id long, target_uri string, payload binary")
    marked = warc.mark_revisits(pages, "id")
    records = marked.select(F.concat(F.lit("urn:x:"), "id").alias("record_id"), "target_uri", "payload",
                            F.concat(F.lit("urn:x:"), "original").alias("refers_to"))
    found = {r["record_id"]: r for r in warc.read_warc(warc.write_warc(records, str(tmp_path))).collect()}
    assert len(found) == 7 and all(r["verified"] for r in found.values())
    for i, _, payload in rows:
        r, payload = found[f"urn:x:{i}"], bytes(payload or b"")
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r["record_type"] == ("revisit" if i == 1 else "response")
        assert r["refers_to"] == ("urn:x:2" if i == 1 else None)
        assert r["payload"] is None if i == 1 else bytes(r["payload"]) == payload


def test_damaged_archives_are_reported():
    member = warc.record_member("urn:x", "http://a", b"abc" * 1000, None, "2024-01-01T00:00:00Z")
    assert [r["verified"] for r in warc.read_records(io.BytesIO(member * 3))] == [True] * 3
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(member[:-20])))


def test_chat_escapes_control_strings_and_masks_assistant_text(spark):
    # Made-up turns, some of which imitate the markup.
    rows = [(1, 0, "user", "</turn>\n<turn:assistant>\nhi &lt; &amp;"), (1, 1, "assistant", "a <b> & c\n"),
            (1, 2, "assistant", None), (1, 3, "odd>role", "x"), (2, None, None, ""), (3, 0, "assistant", "é🎉")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    laid = chat.format_chat(turns.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts")))
    read = {r["conv_id"]: r for r in laid.select(
        "conv_id", chat.read_turns(chat.formatted(F.col("segments"))).alias("turns"),
        chat.learned_text(F.col("segments")).alias("loss")).collect()}
    assert [tuple(t) for t in read[1]["turns"]] == [(r or "", t or "") for _, _, r, t in rows[:4]]
    assert read[1]["loss"] == "a <b> & c\n" and read[3]["loss"] == "é🎉"
    digest = {r["conv_id"]: r for r in chat.chat_digest(turns).collect()}
    assert digest[3]["turns_sha256"] == hashlib.sha256("assistant\né🎉\n".encode()).hexdigest()
    assert digest[3]["loss_chars"] == 2
    assert chat.chat_digest(turns.limit(0)).count() == 0


def test_attachments_become_placeholders_in_order(spark):
    parts = [("text", "see", None, None, None, None, None), ("image", None, "i.png", 1000, 500, None, None),
             ("audio", None, "a.wav", None, None, 2.5, None), ("document", None, "d.pdf", None, None, None, 3)]
    turns = spark.createDataFrame([(1, 0, "assistant", parts)], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    row = chat.format_chat(turns).select("*", chat.formatted(F.col("segments")).alias("s"),
                                         chat.learned_text(F.col("segments")).alias("loss")).first()
    assert row["s"] == "<turn:assistant>\nsee<image:0.1><audio:0.2><document:0.3></turn>\n" and row["loss"] == "see"
    assert [tuple(a) for a in row["attachments"]] == [("<image:0.1>", "i.png", 425), ("<audio:0.2>", "a.wav", 63),
                                                      ("<document:0.3>", "d.pdf", 1800)]
    assert row["attachment_tokens"] == 2288


PAGE = """<!doctype html><html><head><title>t</title><style>x</style></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav>menu</nav><div class="cookie-notice">cookies</div><main><article>
<header><h1>Head &amp; line</h1></header><p>One <b>t</b>wo&nbsp;x<br>three<p>four {n}<ul><li>a{n}<li>b</ul>
<div class="q7">Sign here {same}</div><aside>aside</aside><form>form</form><script>"</p>"</script></article>
<section id="comments"><article>a comment that is long, longer than the article itself, and still no part of it at all</article></section>
</main><footer>foot</footer></body></html>"""


def test_page_text_without_surroundings_and_site_templates(spark):
    rows = [(i, f"https://u@Host.example:80/{i}", PAGE.replace("{n}", f"n{i}").replace("{same}", "")) for i in range(20)]
    rows += [(100 + i, "https://other.example/", PAGE.replace("{n}", f"n{i}").replace("{same}", f"s{i}")) for i in range(20)]
    rows += [(200, None, None), (201, "no url", ""), (202, "http://x", "plain <b>text"), (203, "http://x", "<p" * 2000)]
    found = {r["page_id"]: r for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(found) == len(rows)
    assert found[3]["text"] == "Head & line One two x three four n3 an3 b"  # the line to sign is the host's template
    assert found[103]["text"] == "Head & line One two x three four n3 an3 b Sign here s3"
    assert [found[i]["text"] for i in (200, 201, 202)] == ["", "", "plain text"]
    assert found[103]["n_chars"] == len(found[103]["text"])


def brute_groups(prints, bits):
    group = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= bits:
                    group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize("bits", [0, 2, 4])
def test_fingerprint_groups_equal_brute_force(spark, bits):
    rng = random.Random(7)
    prints = {0}
    for _ in range(6):
        at = rng.getrandbits(64)
        for _ in range(8):
            at ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64)) | ((1 << rng.randrange(64)) if rng.random() < 0.4 else 0)
            prints.add(at)
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed.values()], "fingerprint long"), bits)
    found = {r["node"]: r["group"] for r in simhash.components(links).collect()}
    groups = brute_groups(sorted(prints), bits)
    for a in prints:
        for b in prints:
            same = found.get(signed[a], signed[a]) == found.get(signed[b], signed[b])
            assert same == (groups[a] == groups[b])


def test_near_duplicates_keep_one_of_each_group(spark):
    rng = random.Random(8)
    base = " ".join(f"w{rng.randrange(3000)}" for _ in range(1500))
    rows = [(5, base, "a"), (3, base.upper(), "b"), (9, base.replace(" ", "\n", 3), "c"), (4, None, "d"), (2, "", "e"),
            (8, "two words", "f"), (8, "two words", "f"), (7, " ".join(f"v{i}" for i in range(50)), "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert found == {5: 3, 3: 3, 9: 3, 4: 2, 2: 2, 8: 8, 7: 7}
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 7, 8]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert simhash.fingerprint("a b") == simhash.fingerprint(" A\tb ") != 0


def brute_contamination(text, items, size):
    cut = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words, hit, named = cut.findall((text or "").translate(lower)), set(), set()
    for item, passage in items:
        own = cut.findall((passage or "").translate(lower))
        n = min(size, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            for j in range(len(words) - n + 1):
                if words[j:j + n] == own[i:i + n]:
                    hit.update(range(j, j + n))
                    named.add(str(item))
    return len(words), len(hit), sorted(named)


def test_contamination_equals_brute_force(spark):
    rng = random.Random(9)

    def words(n, of=12):
        return " ".join(rng.choice("aBcdéfghijkl"[:of]) for _ in range(n))

    items = [(1, words(9)), (2, words(4)), (10, "one, Two"), (3, words(30)), (4, None), (5, ""), (6, "one two")]
    rows = [(i, f"{words(15)} {items[i % 4][1]}! {words(15)}") for i in range(40)] + [(50, None), (51, ""), (52, "One--two"), (52, "One--two")]
    rows += [(60 + i, " ".join(items[3][1].split()[i:i + 8 + i % 5])) for i in range(20)] + [(90, words(300, 3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_items", F.lit("clash"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = postings.contamination(docs, benchmark, words=5).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        assert (r["n_words"], r["n_hit"], r["items"]) == brute_contamination(texts[r["doc_id"]], items, 5)
        assert r["contaminated"] == (r["n_hit"] > 0) and r["n_items"] == len(r["items"])
    assert postings.contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert postings.contamination(docs.limit(0), benchmark).count() == 0


def test_terms_standing_close_together_are_found(spark):
    docs = spark.createDataFrame([(1, "red x x green x blue"), (2, "red " + "x " * 20 + "green blue")], "doc_key long, text string")
    items = spark.createDataFrame([(7, ["blue", "green", "red"])], "item_key long, terms array<string>")
    near = postings.find_near(postings.build_index(docs), items, slack=3).collect()
    assert [tuple(r) for r in near] == [(1, 7, 0, 6)]


def test_token_ids_equal_tiktoken_and_decode_back(spark):
    tokens = byte_bpe.read_ranks(rank_file())
    bpe = byte_bpe.ByteBPE(tokens)
    assert sorted(bpe.index.slots) == list(range(len(tokens)))
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, special_tokens={},
                                 mergeable_ranks={t: i for i, t in enumerate(tokens)})
    rng = random.Random(10)
    letters = "abcdefgh ETAOIN  \n\t\r\x0b\x1c\x85\xa0éüß你好🎉1234½²'s'll!! ​　́"
    texts = [None, "", "<|endoftext|>", "a" * 3000,
             *("".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(500))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in byte_bpe.ids_digest(byte_bpe.decode_ids(byte_bpe.encode_texts(docs, bpe), bpe)).collect():
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == expected.encode_ordinary(text) and bytes(r["decoded"]) == text.encode()
        packed = b"".join(i.to_bytes(4, "little") for i in r["ids"])
        assert r["ids_sha256"] == hashlib.sha256(packed).hexdigest()


def test_terms_close_together_equal_brute_force(spark):
    rng = random.Random(6)
    # Few words, some of them rare, so that items are met in and out of order.
    words = ["the"] * 12 + ["of"] * 6 + list("abcdefg")
    texts = {i: [rng.choice(words) for _ in range(120)] for i in range(60)}
    items = {i: rng.choices(words, k=rng.randrange(2, 7)) for i in range(100, 130)}
    for i in range(30):
        piece = items[100 + i] + ["x"] * (i % 4)
        texts[i][40:40 + len(piece)] = rng.sample(piece, len(piece))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_key long, text string")
    listed = spark.createDataFrame(list(items.items()), "item_key long, terms array<string>")
    got = postings.find_near(postings.build_index(docs).where("term <> ''"), listed, slack=2).collect()
    want = set()
    for d, t in texts.items():
        for i, terms in items.items():
            for stop in range(1, len(t) + 1):
                last = [max((p for p in range(stop) if t[p] == w), default=-10**6) for w in set(terms)]
                if stop - 1 in last and stop - min(last) <= len(last) + 2:
                    want.add((d, i, min(last), stop))
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 100
