"""Reading pictures, and grouping those that look alike."""

import struct
import zlib

import numpy as np
import pytest

from blobcatalog.functions.pictures import gray_cells, read_picture
from blobcatalog.plans import pictures
from conftest import data_dir


def png(pixels, filters=(0,)):
    """A PNG file whose rows use the given filters in turn."""
    height, width, step = pixels.shape
    rows, above = [], np.zeros(width * step, int)
    for y in range(height):
        line, kind = pixels[y].ravel().astype(int), filters[y % len(filters)]
        a = np.concatenate([np.zeros(step, int), line[:-step]])
        c = np.concatenate([np.zeros(step, int), above[:-step]])
        guess = a + above - c
        near = np.select([(abs(guess - a) <= abs(guess - above)) & (abs(guess - a) <= abs(guess - c)), abs(guess - above) <= abs(guess - c)], [a, above], c)
        rows.append(bytes([kind]) + ((line - [0, a, above, (a + above) // 2, near][kind]) % 256).astype(np.uint8).tobytes())
        above = line
    packed = zlib.compress(b"".join(rows))
    chunks = [(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 2 if step == 3 else 0, 0, 0, 0)), (b"IDAT", packed[:50]), (b"IDAT", packed[50:]), (b"IEND", b"")]
    return bytes.fromhex("89504E470D0A1A0A") + b"".join(struct.pack(">I", len(d)) + k + d + struct.pack(">I", zlib.crc32(k + d)) for k, d in chunks)


def bmp(pixels):
    height, width, _ = pixels.shape
    rows = b"".join(r[:, ::-1].tobytes() + bytes(-width * 3 % 4) for r in pixels[::-1])
    return b"BM" + struct.pack("<IHHI", 54 + len(rows), 0, 0, 54) + struct.pack("<IiiHHIIiiII", 40, width, height, 1, 24, 0, len(rows), 0, 0, 0, 0) + rows


@pytest.mark.parametrize("shape", [(1, 1, 3), (9, 7, 1), (50, 61, 3)])
def test_files_give_back_their_pixels(shape):
    pixels = np.random.default_rng(1).integers(0, 256, shape).astype(np.uint8)
    for filters in ((0,), (1,), (2,), (3,), (4,), (4, 0, 3, 1, 2)):
        assert (read_picture(png(pixels, filters)) == pixels).all()
    if shape[2] == 3:
        assert (read_picture(bmp(pixels)) == pixels).all()
    for broken in (None, b"", b"BM", png(pixels)[:-30], b"GIF89a", bmp(pixels.repeat(3, 2)[:, :, :3])[:-1]):
        assert read_picture(broken) is None


def test_cells_share_pixels_by_area():
    pixels = np.random.default_rng(2).integers(0, 256, (12, 50, 3)).astype(np.uint8)
    fine = (pixels @ [0.299, 0.587, 0.114]).repeat(8, 0).repeat(8, 1)  # each pixel cut into 8 x 8, so that cells have whole ones
    assert np.allclose(gray_cells(pixels), fine.reshape(8, 12, 8, 50).mean((1, 3)).ravel())


def check_groups(found, files):
    """Every match is within a group, and groups are connected by distances of at most 20."""
    cells = {k: gray_cells(p) for k, data in files.items() if (p := read_picture(data)) is not None}
    names = sorted(cells)
    table = np.array([cells[k] for k in names])
    groups = np.array([found[k] for k in names])
    assert {k for k, g in found.items() if g is None} == set(files) - set(names)
    assert all(min(np.array(names)[groups == g]) == g for g in set(groups))
    reached = {}
    for i, row in enumerate(table):
        distance = np.abs(table - row).mean(1)
        assert (groups[distance <= 10] == groups[i]).all()
        reached[names[i]] = {names[j] for j in np.flatnonzero((distance <= 20) & (groups == groups[i]))}
    for g in set(groups):
        seen, rest = {g}, [g]
        while rest:
            new = reached[rest.pop()] - seen
            seen |= new
            rest += new
        assert seen == set(np.array(names)[groups == g])


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_groups_hold_all_matches(spark, folder):
    d = data_dir(folder)
    files = {r.picture_key: r.content for r in spark.read.parquet(f"{d}/pictures.parquet").collect()}
    found = {r.picture_key: r.group_key for r in pictures.near_duplicate_images(spark, d).collect()}
    assert set(found) == set(files)
    check_groups(found, files)


def test_small_parts_and_many_look_alikes(spark, monkeypatch):
    monkeypatch.setattr(pictures, "PART", 20)
    rng = np.random.default_rng(3)
    # Made-up pictures: random blocks, and one picture in many shades and sizes.
    rough = [rng.integers(0, 256, (4, 4, 1)).repeat(12, 0).repeat(12, 1) for _ in range(150)]
    alike = [np.clip(rough[0].repeat(1 + i % 3, 0) + i % 9, 0, 255) for i in range(150)]
    files = {f"p{i:03d}": png(p.astype(np.uint8)) for i, p in enumerate(rough + alike)}
    found = pictures.similar_pictures(spark.createDataFrame(files.items(), "picture_key string, content binary"))
    check_groups({r.picture_key: r.group_key for r in found.collect()}, files)


def test_each_tree_deals_a_picture_once_and_matches_meet():
    rng = np.random.default_rng(4)
    # Made-up cells: varied pictures, and copies at distance 10 that are brighter or have a small patch changed.
    cells = rng.normal(128, 50, (20_000, 64)).astype(np.float32)
    patch = np.zeros(64)
    patch[[27, 28, 35, 36]] = 160
    copies = [cells[:2000] + 10, cells[:2000] + patch]
    met = np.zeros((2, 2000), bool)
    for seed in range(pictures.TREES):
        tree = pictures._tree(cells, 14, 500, np.random.default_rng(seed))
        parts = [dict.fromkeys(rows.tolist(), part) for part, rows in pictures._dealt(tree, cells, np.arange(len(cells)))]
        assert sum(map(len, parts)) == len(cells) and max(map(len, parts)) <= 500
        own = {row: part for rows in parts for row, part in rows.items()}
        for i, copy in enumerate(copies):
            for part, rows in pictures._dealt(tree, copy, np.arange(2000)):
                met[i, rows] |= [own[row] == part for row in rows.tolist()]
    assert met.mean(axis=1).min() > 0.995


def test_empty_and_unreadable_tables(spark):
    rows = spark.createDataFrame([("a", None), ("b", b"x")], "picture_key string, content binary")
    assert sorted(map(tuple, pictures.similar_pictures(rows).collect())) == [("a", None), ("b", None)]
    assert pictures.similar_pictures(rows.limit(0)).collect() == []
