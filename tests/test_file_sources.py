"""Archives, workbooks and deliveries of unusual make."""

import datetime as dt
import io
import os
import tracemalloc
import zipfile

from carelake.plans import deliveries
from carelake.sources import files

HEADER = "patient_id,sex,birth_date,site_code\n"


def test_members_of_any_kind_are_read(spark, scratch_dir):
    inner = io.BytesIO()
    with zipfile.ZipFile(inner, "w") as zf:
        zf.writestr("inside.csv", HEADER + "hidden,F,,\n")
    data = io.BytesIO(b"text before the archive\n")
    data.seek(0, os.SEEK_END)
    with zipfile.ZipFile(data, "a") as zf:
        for n, method in enumerate((zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA)):
            zf.writestr(f"folder/ñ{n}.CSV", HEADER + f"{n},F,2000-01-01,a\n", method)
            zf.writestr(f"inner{n}.zip", inner.getvalue(), zipfile.ZIP_STORED)
        zf.writestr("empty.csv", "")
    with open(os.path.join(scratch_dir, "all.zip"), "wb") as f:
        f.write(data.getvalue())
    with open(os.path.join(scratch_dir, "nothing.zip"), "wb") as f:
        f.write(b"PK")
    out = files.archive_ingest(spark, scratch_dir)
    assert sorted((r.member, r.patient_id) for r in files.readable_rows(out).collect()) == [(f"folder/ñ{n}.CSV", str(n)) for n in range(4)]
    assert [r.archive for r in files.unreadable_archives(out).collect()] == ["nothing.zip"]


def test_memory_stays_flat_as_a_sheet_grows():
    def peak(rows):
        body = "".join(f'<row r="{i}"><c r="B{i}" t="inlineStr"><is><t>v{i}</t></is></c></row>' for i in range(1, rows + 1))
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w", zipfile.ZIP_DEFLATED) as zf:
            zf.writestr("s.xml", f'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{body}</sheetData></worksheet>')
        with zipfile.ZipFile(data) as zf:
            tracemalloc.start()
            n = sum(row == [None, f"v{i}"] for i, row in enumerate(files.sheet_rows(zf, "s.xml"), start=1))
            most = tracemalloc.get_traced_memory()[1]
            tracemalloc.stop()
        assert n == rows
        return most

    assert peak(40_000) < 1.5 * peak(4_000)


def test_unknown_columns_are_kept_as_delivered(spark, scratch_dir):
    def deliver(name, text):
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
        return os.path.join(scratch_dir, name)

    history = os.path.join(scratch_dir, "history")
    may = deliver("may.csv", 'Nota.1;Documento;SEXO;a`b\n" x;""y""\r\nz\\ ";1;F;007\n" x;""y""\r\nz\\ ";1;F;007\n;2;M;""\n')
    june = deliver("june.csv", "ID Paciente;extra\n1;é\n")
    for _ in range(2):  # a delivery that comes again replaces its month
        deliveries.store_deliveries(spark, {dt.date(2024, 5, 15): may}, history)
    deliveries.store_deliveries(spark, {dt.date(2024, 6, 15): june}, history)
    stored = spark.read.parquet(history)
    known = sorted((r.period.month, r.patient_id, r.sex or "", r.sw_diabetes) for r in stored.collect())
    assert known == [(5, "1", "F", 0), (5, "1", "F", 0), (5, "2", "M", 0), (6, "1", "", 0)]
    got = sorted((r.period.month, r.patient_id, r.column_name, r.value) for r in deliveries.roster_extra_columns(stored).collect())
    assert got == [(5, "1", "Nota.1", ' x;"y"\r\nz\\ ')] * 2 + [(5, "1", "a`b", "007")] * 2 + [(6, "1", "extra", "é")]
