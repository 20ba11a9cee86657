import hashlib
import re

from pyspark.sql import functions as F

from carestar.llm import chat, warc


def test_conversations_read_back_as_written(spark):
    # Made-up turns: neighbours of one role, control strings, escapes, nulls and equal turn numbers.
    rows = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "a<\\|b|>"), (1, 2, "assistant", ""), (1, 3, None, None), (1, 4, "assistant", "é\n<|"),
            (2, 1, "assistant", "b"), (2, 1, "assistant", "a"), (2, None, "user", "first"), (None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.digests(turns).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    one = [(r or "", t or "") for _, _, r, t in rows[:5]]
    assert got[1].n_turns == 5 and got[1].turns_sha256 == digest("".join(f"{r}\n{t}\n" for r, t in one))
    learnt = "".join(t for r, t in one if r == "assistant")
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(learnt), digest(learnt))
    assert got[2].turns_sha256 == digest("user\nfirst\nassistant\na\nassistant\nb\n") and got[None].n_turns == 1
    text = chat.format_conversations(turns).where("conv_id = 1").first().formatted
    assert len(re.findall(r"<\|im_start\|>", text)) == 4 and text.count(chat.NEXT) == 1
    assert chat.digests(turns.limit(0)).count() == 0


def test_archives_give_back_every_page(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 7)
    same = "<p>same</p>" * 20
    rows = [(i, f"https://www.site{i % 5}.example.com/p{i}?q#top", f"<p>page {i} é</p>\r\n\r\n") for i in range(60)]
    rows += [(100 + i, "http://hot.example.org/", same) for i in range(40)] + [(200, None, None), (201, "http://a b/\nc", "tiny"), (202, "x", "tiny"), (-3, "http://hot.example.org/", same)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = str(tmp_path / "archive")
    written = warc.write_archives(pages, folder)
    keys = pages.select(warc.capture_key(F.col("url"), F.col("page_id")).alias("key"))
    got = {r.page_id: r for r in warc.read_captures(keys, written, folder).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        body, r = (html or "").encode(), got[page]
        revisit = html == same and page != -3
        assert (r.record_type, r.refers_to) == (("revisit", -3) if revisit else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert revisit or bytes(r.payload) == body
    assert warc.read_captures(spark.createDataFrame([("nowhere",), (None,)], "key string"), written, folder).count() == 0
