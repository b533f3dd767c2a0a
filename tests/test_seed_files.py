"""Requests from seed CSV files with differing headers, against Python's csv module."""

import csv
import io
import json
import os
import re

import pytest

from helpers import WHITE_SPACE
from reviewlake.functions import fields as FD
from reviewlake.operators import seed_files as SF
from reviewlake.plans import seeds

FILES = "path string, content binary"

# Made-up seed lists: names that differ by case, quotes, line breaks, short and long rows, unusable files.
CASES = {
    "a.csv": '﻿"id","Name","web","URL"\r\n"1","A, ""B""\r\nx","yes"," http://a "\r\n\r\n2,b,,http://b\r\n3,c\r\n4,d,○,http://d,extra',
    "b.csv": "FID,fid,memo,web\n,0xA:0xb,,1\n0Xc:0X1,,,1\n,,　0xd:0xe ,1\n,,0xf:,1\n",
    "c.csv": "google_map_url,url,URL,web\n 　,http://x,http://y,1\n,,http://y,1\n,http://x,,1\n",
    "d.csv": "Web,url\nyes,http://x\n",
    "e.csv": "web,url\n",
    "f.csv": "web,url\n,http://x\n",
    "g.csv": "",
    "h.csv": "\nweb,url\n1,http://x\n",
    "i.csv": '"web","web url"\n"1",""\n',
}


def brute(path, content):
    try:
        text = bytes(content).removeprefix(b"\xef\xbb\xbf").decode()
    except UnicodeDecodeError:
        return "not_utf8"
    lines = list(csv.reader(io.StringIO(text, newline="")))
    if not lines or not lines[0]:
        return "missing_header"
    names, rows = lines[0], [x for x in lines[1:] if x]
    if "web" not in names:
        return "missing_skip_column"
    found = []
    for number, row in enumerate(rows, 1):
        cells = (row + [""] * len(names))[:len(names)]

        def lookup(aliases):
            for alias in aliases:
                exact = [c for n, c in zip(names, cells) if n == alias][-1:]
                close = [c for n, c in zip(names, cells) if n.lower() == alias.lower()][-1:]
                for cell in exact + close:
                    if cell:
                        return cell.strip(WHITE_SPACE)
            return ""

        url, fid = lookup(FD.SEED_URL_ALIASES), lookup(FD.SEED_FID_ALIASES)
        fid = fid or next((c.strip(WHITE_SPACE) for c in cells
                           if re.fullmatch("0x[0-9a-f]+:0x[0-9a-f]+", c.strip(WHITE_SPACE), re.IGNORECASE)), "")
        if fid and not url:
            url = f"https://www.google.com/reviews?fid={fid}&sort=qualityScore&hl=ja&brd_json=1"
        if dict(zip(names, cells))["web"].strip(WHITE_SPACE) and url:
            found.append((path, number, url, 10, lookup(FD.SEED_FACILITY_ID_ALIASES) or None, fid or None))
    return found or ("no_requests" if rows else "no_rows")


def check(spark, files, folder):
    rows = {r.path: brute(r.path, r.content) for r in files.collect()}
    requests, unused = seeds.write_file_requests(files, folder)
    expected = sorted(x for found in rows.values() if isinstance(found, list) for x in found)
    assert sorted(map(tuple, requests.collect())) == expected
    assert dict(map(tuple, unused.collect())) == {p: why for p, why in rows.items() if isinstance(why, str)}
    written = []
    for at, _, names in os.walk(os.path.join(folder, "requests")):
        for name in names:
            if name.endswith(".json"):
                with open(os.path.join(at, name), encoding="utf-8") as lines:
                    written += map(json.loads, lines)
    fields = ("url", "days_limit", "facility_id", "fid")
    assert sorted(map(json.dumps, written)) == sorted(
        json.dumps({k: v for k, v in zip(fields, row[2:]) if v is not None}) for row in expected)


def test_made_up_files(spark, scratch_dir):
    rows = [(f"x/{name}", text.encode()) for name, text in CASES.items()] + [
        ("x/j.csv", "施設ID,web\n1,1\n".encode("cp932")), ("y/a.csv", CASES["a.csv"].encode())]
    check(spark, spark.createDataFrame(rows, FILES), os.path.join(scratch_dir, "out"))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_sample_files(spark, data_dir, scratch_dir, sf):
    check(spark, spark.read.parquet(os.path.join(data_dir, sf, "seed_files.parquet")), os.path.join(scratch_dir, "out"))


def test_long_cells_and_files(spark):
    text = "web,url,memo\n" + '1,http://x,"' + 'a ""b""\n' * 50_000 + '"\n' + "1,http://y,\n" * 20_000
    files = spark.createDataFrame([("long.csv", text.encode())], FILES)
    assert SF.seed_file_requests(files).count() == 20_001
