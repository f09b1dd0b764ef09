"""Features of executable files, on bytes that the tests build."""

import os
import struct

import numpy as np
import pytest
from tessera.operators.detect import binary_string_features, elf_feature_table, pe_feature_table, string_tokens
from tessera.plans import malware
from tests.conftest import DATA_ROOT


def pe_file(word, imports=((3, True), (2, False)), name=b".text", machine=0x14C):
    """A made-up Windows file with one section that holds an import table: (functions, has a lookup table) per DLL."""
    tables, thunks = b"", b""
    base = 20 * (len(imports) + 1)
    for functions, has_lookup in imports:
        address = 0x1000 + base + len(thunks)
        thunks += struct.pack("<" + "IQ"[word == 8] * (functions + 1), *range(1, functions + 1), 0)
        tables += struct.pack("<5I", address if has_lookup else 0, 0, 0, 77, address)
    body = tables + bytes(20) + thunks
    body += bytes(-len(body) % 512)
    optional = struct.pack("<HBB9I", {4: 0x10B, 8: 0x20B}[word], 14, 2, 4096, 512, 0, 0x1234, 0x1000, 0, 0, 4096, 512)
    optional += struct.pack("<6H4I2H", 6, 1, 0, 5, 6, 2, 0, 0x5000, 0x400, 99, 3, 0x8140)
    optional += struct.pack("<4" + "IQ"[word == 8], 1 << 20, 4096, 1 << 19, 8192) + struct.pack("<2I", 0, 16)
    optional += struct.pack("<4I", 0, 0, 0x1000, len(tables) + 20) + bytes(8 * 14)
    section = struct.pack("<8s6I2HI", name, len(body), 0x1000, len(body), 0x400, 0, 0, 0, 0, 0x60000020)
    head = b"MZ" + bytes(58) + struct.pack("<I", 64) + b"PE\0\0" + struct.pack("<2H3I2H", machine, 1, 123456, 0, 0, len(optional), 0x102) + optional + section
    return head + bytes(0x400 - len(head)) + body


def elf_file(word, order):
    """A made-up ELF file: one loaded segment, an unknown one, and sections of text, symbols, zeros and names."""
    w = "IQ"[word == 8]
    head, segment, symbol = {4: (52, 32, 16), 8: (64, 56, 24)}[word]
    names = b"\0.text\0.dynsym\0.bss\0.lost\0"
    text, symbols = b"\x90" * 40, b""
    for info in (0x00, 0x12, 0x12, 0x21, 0x02):  # untyped local, functions, a weak object, a local function
        symbols += struct.pack(order + "IIIBBH", 1, 0, 0, info, 0, 0) if word == 4 else struct.pack(order + "IBBHQQ", 1, info, 0, 0, 0, 0)
    start = head + 2 * segment
    offsets = [start, start + 40, start + 40 + len(symbols)]
    data = text + symbols + names

    def segment_entry(kind, flags, offset, size, memory):
        values = (offset, 0x8000, 0x8000, size, memory)
        return struct.pack(f"{order}I5{w}I{w}", kind, *values, flags, 4) if word == 4 else struct.pack(f"{order}II6{w}", kind, flags, *values, 4)

    def section_entry(name, kind, flags, address, offset, size):
        return struct.pack(f"{order}2I4{w}2I2{w}", name, kind, flags, address, offset, size, 0, 0, 1, 0)

    table = (bytes(struct.calcsize(f"{order}2I4{w}2I2{w}")) + section_entry(1, 1, 6, 0x8000, offsets[0], 40)
             + section_entry(7, 11, 2, 0x8028, offsets[1], len(symbols)) + section_entry(15, 8, 3, 0x9000, 10 ** 6, 10 ** 6)
             + section_entry(20, 1, 2, 0x9100, offsets[2], 4) + section_entry(0, 3, 0, 0, offsets[2], len(names)))
    header = b"\x7fELF" + bytes([word // 4, 1 if order == "<" else 2, 1]) + bytes(9)
    header += struct.pack(f"{order}2HI3{w}I6H", 2, 40, 1, 0x8010, head, start + len(data), 5, head, segment, 2, len(table) // 6, 6, 5)
    return header + segment_entry(1, 5, start, 40 + len(symbols), 4096) + segment_entry(0x70000001, 4, start, 8, 8) + data + table


def test_cut_and_odd_files(spark):
    whole = {"p4": pe_file(4), "p8": pe_file(8), "e4": elf_file(4, ">"), "e8": elf_file(8, "<")}
    rows = [(k, v) for k, v in whole.items()]
    rows += [(f"{k}-{n}", v[:n]) for k, v in whole.items() for n in range(2 if k[0] == "p" else 4, len(v), 37)]
    rows += [("empty", b""), ("null", None), ("script", b"#!/bin/sh\necho"), ("words", b"MZ and nothing else"), ("far", b"MZ" + b"\xff" * 100), ("elf", b"\x7fELF" + b"\xff" * 100)]
    files = spark.createDataFrame([(*r, "x") for r in rows], "path string, content binary, valid string")
    for table, kind in ((pe_feature_table, "p"), (elf_feature_table, "e")):
        got = {r.path: r.valid for r in table(files).collect()}
        assert {p for p, valid in got.items() if valid} == {f"{kind}4", f"{kind}8"}
        assert {p for p in got if "-" in p} == {p for p, _ in rows if "-" in p and p[0] == kind}
        assert table(files.limit(0)).collect() == []


def test_printable_strings_and_exclusive_tokens(spark):
    # made-up byte strings standing in for executable files
    rows = [("a", b"\x00\x01GetProcAddress_LoadLib\x00\xffkernel32.dll!!\x00", "malware", True),
            ("b", b"\x00\x00short\x00UserInterfaceLib_x\x00common_words", "benign", True),
            ("c", b"\x90GetProcAddress_LoadLib\x90getprocaddress_loadlib path\x90", "malware", False),
            ("d", b"path Path PATH common_words", "malware", True), ("e", None, "malware", True)]
    files = spark.createDataFrame(rows, "path string, content binary, label string, is_train boolean")
    toks = {(r.path, r.token): r.n for r in string_tokens(files).collect()}
    assert ("a", "getprocaddress_loadlib") in toks and ("a", "dll") in toks
    assert not any(p == "b" and t == "short" for p, t in toks)
    feats = {r.path: r.token_counts for r in binary_string_features(files).collect()}
    assert feats["c"] == {"path": 1, "dll": 0, "getprocaddress_loadlib": 2, "kernel32": 0} and feats["d"]["path"] == 3
    assert feats["b"] == feats["e"] == dict.fromkeys(feats["c"], 0)


def test_detector_report(spark, tmp_path):
    rows = malware.malware_detector(spark, os.path.join(DATA_ROOT, "sf0.1"), str(tmp_path)).collect()
    assert [r["format"] for r in rows] == ["pe", "elf"]
    for r in rows:
        predicted = [tuple(p) for p in spark.read.parquet(f"{tmp_path}/{r['format']}/predictions").select("y", "prediction").collect()]
        assert r.files == len(predicted) and r.accuracy == pytest.approx(sum(a == b for a, b in predicted) / len(predicted))
        assert r.files < 100 or r.accuracy >= 0.75
        assert r.fpr == pytest.approx(predicted.count((0.0, 1.0)) / sum(y == 0 for y, _ in predicted))


def test_detector_without_two_classes(spark, tmp_path):
    folder = tmp_path / "tables"
    files = [(f"f{i}", pe_file(4, machine=i), "benignware") for i in range(12)]
    spark.createDataFrame(files, "path string, content binary, label string").write.parquet(f"{folder}/binaries.parquet")
    pe, elf = malware.malware_detector(spark, str(folder), str(tmp_path / "out")).collect()
    assert pe.accuracy == 1.0 and pe.fpr == 0.0 and pe.recall is None and elf.files == 0 and elf.accuracy is None
