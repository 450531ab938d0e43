"""Test the Python kernels and their downstream Spark results against reference models and hand-computed cases.

All pages, records and corrupt files are synthetic test data.
"""

import gzip
import random
import struct
import sys
import tracemalloc
import zlib
from types import SimpleNamespace
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from proofmill.errors import MissingDecoderError
from proofmill.kernels import archives, image_files, pixels, shingles
from proofmill.operators.crawl.blocks import BlockSettings, split_pages
from proofmill.operators.photos import photo_metrics, photo_usability
from proofmill.sources.tables import STORED_OBJECTS
from tests.models import dedup, photos
from tests.support.builders import (
    create_df,
    png,
    make_png_file,
    stored,
    make_texture,
    make_warc_record,
)
from tests.support.compare import collect_by_key

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
texts = st.lists(st.none() | st.text() | st.text("ab Σé_.\n"), min_size=1, max_size=6)


@deterministic_settings
@given(texts)
def test_sketches_match_reference_tokens_and_shingles(batch):
    array = pa.array(batch, pa.string())
    assert shingles.normalize_texts(array).to_pylist() == [
        " ".join(dedup.tokens(text)) for text in batch
    ]
    for text, sketch in zip(
        batch, shingles.sketch_texts(array, 5, 64, 8, 42, False).to_pylist()
    ):
        assert (sketch["token_count"], len(sketch["shingles"])) == (
            len(dedup.tokens(text)),
            len(dedup.shingles(text)),
        )
        assert [sketch] == shingles.sketch_texts(
            pa.array([text], pa.string()), 5, 64, 8, 42, False
        ).to_pylist()


def test_batch_without_tokens_has_zero_signatures_and_no_bands():
    fingerprints = shingles.portable_fingerprints(
        pa.array([None, "?!"]), 5, 64, 8, 42
    ).to_pylist()
    assert fingerprints == [dict(signature=[0] * 64, lsh_bands=[])] * 2


def split(spark, pages, **settings):
    pages_df = spark.createDataFrame(
        pa.table({"html": pa.array(pages, pa.string())})
    ).coalesce(1)
    return [
        tuple(row)
        for row in split_pages(
            pages_df, BlockSettings(min_chars=3, **settings)
        ).collect()
    ]


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<main><p>one</p><p>two</p></main>", ["one", "two"]),
        ("<div>own<span>inner</span><p>long</p>tail</div>", ["own tail", "long"]),
        ("<div>own<p>x</p>tail</div>", ["own x tail"]),
        ("<p>one<p>two<div>three</div>four", ["one", "two", "three"]),
        ("<ul><li>one<li>two<ul><li>x</ul></ul>", ["one", "two x"]),
        ("<h1>one<h2>two</h3>out", ["one", "two"]),
        (
            "<p>a<!-- b -->c<script>'</p>'</script>d<noscript><p>hidden</p></noscript>",
            ["a c d"],
        ),
        ("<p>jo</i>in</body>ed</p>", ["joined"]),
        ("<div>cut</p>here</div>", ["cut here"]),
        ("<p><b>bold<p>still</b>plain", ["bold", "still plain"]),
        ("<b>x<p>one</b>two</p>", ["one two"]),
        ("<div><p><b>bold</p>not own</div>", ["bold"]),
        ("<div><table><tr><td>a<td>b</td>moved</table></div>", ["moved a b"]),
        ("<div>no<td>cell</td></div>", ["nocell"]),
        (
            "<table><caption>top<tr><th>one<tr><td><div>two</table>out",
            ["top", "one", "two"],
        ),
        ("<p>a &lt; b &amp c&nbsp;&#x64; < e", ["a < b & c d < e"]),
        ("<P title='a>b'>text<IMG ALT=picture alt=second>", ["text", "picture"]),
        (
            '<meta name=keywords content=skip><meta property="og:title" content=" a  b ">',
            ["a b"],
        ),
        ('<img alt="x?a=1&copy=2 &copy; &amp b">', ["x?a=1&copy=2 © & b"]),
        ("<title>a<b>c</title>", ["a<b>c"]),
        ('<p>cut off<a href="x', ["cut off"]),
        ("<p>one<svg><path/></svg>two", ["one two"]),
        ("<span>" * 520 + "<p>on<b>e", ["on e"]),
        ("<p>in<table><td>it</table>", ["in it"]),
        ("<!DOCTYPE html><p>out<table><td>it</table>", ["out"]),
        ("<p><svg><![CDATA[a<b]]></svg><![CDATA[no]]>", ["a<b"]),
        ("<div><template><template>no</template>never</template>yes</div>", ["yes"]),
        ("<p>fine<![odd <", ["fine"]),
        ("<p>R&D", ["R&D"]),
        ("<p><b>" + "<span>" * 900 + "one</b>two", ["one two"]),
        ("<p>text<script src=x />code</script><svg><script/></svg>more", ["text more"]),
        ("<div>é😀<p>ßüö</p><p>ñ</p>数据</div>", ["é😀 数据", "ßüö"]),
        ("<b><div>" * 5000 + "deep" + "</b>" * 5000, ["deep"]),
    ],
    ids=lambda value: value[:30] if isinstance(value, str) else "",
)
def test_text_blocks_follow_browser_parsing_rules(spark, html, expected):
    assert split(spark, [html])[0][1] == expected


def test_custom_parser_overrides_default(spark):
    page = "<html xmlns='urn:x'><title> T </title><p>own<div>inner</div>tail</p><script>hidden</script></html>"
    assert split(spark, [page, None], parser=ElementTree.fromstring) == [
        ("T", ["own tail", "inner"]),
        ("", []),
    ]


_TAGS = "p b a code div li ul table tr td caption h1 svg title script select".split()


def test_malformed_html_parses_without_errors_or_duplicate_text(spark):
    rng = random.Random(1)
    fragments = [
        *(f"<{slash}{tag}>" for tag in _TAGS for slash in ("", "/")),
        "<!--",
        "<",
    ]
    pages = [
        "".join(rng.choice([*fragments, *[f" word{n} "] * 9]) for n in range(size % 60))
        for size in range(1000)
    ]
    for _, blocks in split(spark, pages):
        words = [word for word in " ".join(blocks).split() if word.startswith("word")]
        assert len(words) == len(set(words))


@deterministic_settings
@given(
    st.integers(1, 300),
    st.integers(1, 20),
    st.lists(st.integers(0, 4), min_size=1, max_size=5),
)
def test_greyscale_images_are_decoded_exactly(height, width, filters):
    grey = np.random.default_rng(height).choice(
        [0, 1, 7, 128, 254, 255], (height, width)
    )
    assert np.array_equal(pixels.decode_grey(png(grey, filters)), grey)
    assert np.array_equal(
        np.concatenate(
            [*image_files.grey_png_strips(png(grey, filters), strip_pixels=150)]
        ),
        grey,
    )


def test_photo_metrics_from_pixel_sums_match_reference(spark):
    rng = np.random.default_rng(1)
    shapes = [(1, 1), (8, 8), *zip(rng.integers(1, 300, 100), rng.integers(1, 21, 100))]
    grey_arrays = [rng.choice([0, 1, 7, 128, 254, 255], shape) for shape in shapes] + [
        np.full((131, 13), 77)
    ]
    images = {str(i): png(grey) for i, grey in enumerate(grey_arrays)}
    objects_df = create_df(spark, STORED_OBJECTS, stored("photos", images))
    sharpness_by_key = collect_by_key(
        photo_usability(objects_df), "object_key", "sharpness"
    )
    for key, actual in collect_by_key(photo_metrics(objects_df), "object_key").items():
        expected = photos.quality(images[key])
        assert actual["perceptual_hash"] == expected["perceptual_hash"]
        for metric in ("brightness_mean", "brightness_std", "blur_score"):
            assert actual[metric] == pytest.approx(expected[metric])
        assert sharpness_by_key[key] == pytest.approx(
            photos.usability(images[key])["sharpness"], abs=1e-4
        )


def test_truncated_or_corrupt_images_fail_to_decode():
    valid_png = png(make_texture(1, 9, 9))
    for corrupt_png in [valid_png[:length] for length in range(len(valid_png))] + [
        valid_png[:45] + b"?" + valid_png[46:]
    ]:
        with pytest.raises(ValueError):
            pixels.decode_grey(corrupt_png)


def test_large_image_is_processed_in_bounded_memory():
    side, compressor = 13_500, zlib.compressobj(1)
    compressed = (
        b"".join(
            compressor.compress(b"\0" + bytes([row % 2 * 100]) * side)
            for row in range(side)
        )
        + compressor.flush()
    )
    tracemalloc.start()
    pixel_sums = pixels.sum_pixels(
        pa.array([make_png_file(side, side, compressed)]),
        ["grey"],
        pixels.decode_grey,
        True,
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        pixel_sums[0]["grey"].as_py() == [50 * side**2, 5000 * side**2]
        and peak_bytes < side * side / 4
    )


def test_missing_decoder_raises_for_valid_images_and_flags_truncated_ones(monkeypatch):
    monkeypatch.setitem(sys.modules, "PIL", None)
    segments = b"".join(
        struct.pack(">HH4x", marker, 6) for marker in (0xFFDB, 0xFFC0, 0xFFDA)
    )
    jpeg = b"\xff\xd8" + segments + b"..\xff\xd9"
    for content in (jpeg, make_png_file(1, 1, zlib.compress(bytes(4)), colour_type=2)):
        with pytest.raises(MissingDecoderError):
            pixels.sum_pixels(pa.array([content]), [], pixels.decode_grey, True)
        truncated_results = pixels.sum_pixels(
            pa.array([content[:end] for end in range(len(content))]),
            [],
            pixels.decode_grey,
            True,
        )
        assert all(truncated_results.field("decode_error").to_pylist())


def test_image_exceeding_decoder_size_limit_raises(monkeypatch):
    def raise_overflow(file):
        raise OverflowError("too many pixels")

    fake_pil = SimpleNamespace(
        Image=SimpleNamespace(
            open=raise_overflow, DecompressionBombError=OverflowError
        ),
        ImageOps=None,
    )
    monkeypatch.setitem(sys.modules, "PIL", fake_pil)
    with pytest.raises(MissingDecoderError, match="too many pixels"):
        pixels.sum_pixels(pa.array([b"\xff\xd8"]), [], pixels.decode_grey, True)


@pytest.mark.parametrize("body_bytes", [5_000_000, 5_242_880])
def test_large_headers_do_not_count_toward_body_size_limit(body_bytes):
    record = make_warc_record(
        "http://a.test/",
        b"b" * body_bytes,
        "text/html; " + "h" * 1_500_000,
        Note="w" * 1_500_000,
    )
    assert len(gzip.decompress(record)) > body_bytes + 3_000_000
    (response,) = archives.read_responses(pa.array([record]), 5_242_880).to_pylist()
    assert (response["body_size"], len(response["body"])) == (body_bytes, body_bytes)


def test_read_responses_skips_other_records_and_rejects_truncated_ranges():
    record = make_warc_record("http://a.test/", b"body\r\n\r\nmore")
    ranges = [
        make_warc_record("x", b"", Type="request") + record,
        record + b"junk",
        record[1:],
    ]
    ranges += [record[:length] for length in range(len(record))]
    bodies = [
        response and response["body"]
        for response in archives.read_responses(pa.array(ranges), 12).to_pylist()
    ]
    assert bodies == [b"body\r\n\r\nmore"] * 2 + [None] * (len(record) + 1)


def test_oversized_body_is_dropped_but_size_is_reported():
    (response,) = archives.read_responses(
        pa.array([make_warc_record("http://a.test/", bytes(10**6))]), 10
    ).to_pylist()
    assert (response["body_size"], response["body"]) == (10**6, None)
