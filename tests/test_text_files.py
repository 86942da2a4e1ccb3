"""Text files read as lines, and words counted in them."""

from tidewater.plans.words import count_words_in_files
from tidewater.sources.text import read_text_files


def test_lines_and_words_of_files(spark, tmp_path):
    docs = tmp_path / "docs"
    (docs / "more").mkdir(parents=True)
    (docs / "a+b.txt").write_bytes("Flow flow\r\n\n  tide x\tflow \r\n".encode())
    (docs / "more" / "c.txt").write_bytes(b"flow")
    lines = read_text_files(spark, str(docs), with_file=True)
    assert sorted(map(tuple, lines.collect())) == [
        ("a+b.txt", ""), ("a+b.txt", "  tide x\tflow "), ("a+b.txt", "Flow flow"), ("more/c.txt", "flow"),
    ]
    assert read_text_files(spark, str(docs)).columns == ["value"]
    counts = count_words_in_files(spark, str(docs), str(tmp_path / "counts"))
    assert {r.word: r.cnt for r in counts.collect()} == {"Flow": 1, "flow": 3, "": 2, "tide x": 1}
