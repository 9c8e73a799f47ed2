"""File ingestion: delimited text, per-site roster files, drifting deliveries, archives, workbooks.

Text files are read line by line in blocks, so a large one is shared among
tasks; each line gets its number in the file from the lines counted per block.
Archives and workbooks need Python's ``zipfile`` and XML parsing; they run in
``mapInPandas`` on the executors. The members of an archive are dealt to all
tasks, a workbook is read by one, and nothing passes through the driver.
"""

from __future__ import annotations

import csv
import io
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.dates import DateLike, to_date

# Folded header names accepted for each roster column of a delivery file.
ROSTER_SYNONYMS: dict[str, tuple[str, ...]] = {
    "patient_id": ("patient_id", "id_paciente", "identificacion", "documento", "numero_documento"),
    "doc_type": ("doc_type", "tipo_documento", "tipodocumento", "tipo_doc"),
    "first_name": ("first_name", "primer_nombre", "nombre1", "primernombre"),
    "second_name": ("second_name", "segundo_nombre", "nombre2", "segundonombre"),
    "last_name": ("last_name", "primer_apellido", "apellido1", "primerapellido"),
    "second_last_name": ("second_last_name", "segundo_apellido", "apellido2", "segundoapellido"),
    "sex": ("sex", "sexo", "genero"),
    "birth_date": ("birth_date", "fecha_nacimiento", "fechanacimiento", "fecha_nac"),
    "site_code": ("site_code", "codigo_sede", "codigosede", "cod_sede", "sede"),
    "sw_diabetes": ("sw_diabetes", "diabetes", "marca_diabetes", "dm"),
    "sw_hypertension": ("sw_hypertension", "hipertension", "marca_hipertension", "hta"),
}
ROSTER_FLAG_COLUMNS = ("sw_diabetes", "sw_hypertension")
ACCENTS_LOWER = "áéíóúüñàèìòù"
PLAIN_LOWER = "aeiouunaeiou"


def delimited_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None, sep: str = ";",
                   encoding: str = "UTF-8", header: bool = True) -> DataFrame:
    """Delimited text with a declared schema (all strings when none is given); a quote within quotes is doubled."""
    reader = spark.read.option("sep", sep).option("encoding", encoding).option("escape", '"').option("header", header).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def numbered_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> tuple[DataFrame, DataFrame]:
    """Lines of every file, and its header.

    The first has ``_path``, ``_line``, ``_no`` (0 for the header) and ``_n`` (lines of the file),
    the second ``_path``, ``source_file`` (the file name) and ``_header``. The encoding must write
    a line break as the one byte that ASCII has for it.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"), "value")
    # ids grow by one from line to line of a block
    blocks = raw.groupBy("_path", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_lines"))
    file = Window.partitionBy("_path")
    before = F.sum("_lines").over(file.orderBy("_block")) - F.col("_lines")
    blocks = blocks.select("_path", "_block", (before - F.col("_first")).alias("_shift"), F.sum("_lines").over(file).alias("_n"))
    line = F.regexp_replace(F.decode(F.col("value").cast("binary"), encoding), r"\r$", "")
    lines = raw.join(F.broadcast(blocks), ["_path", "_block"]).select("_path", line.alias("_line"), (F.col("_id") + F.col("_shift")).alias("_no"), "_n")
    headers = lines.where("_no = 0").select("_path", F.regexp_extract("_path", r"([^/]+)$", 1).alias("source_file"), F.col("_line").alias("_header"))
    return lines, headers


def fold_header(c: Column) -> Column:
    """Header name folded for matching: lower case, accents removed, no spaces, hyphens or underscores."""
    return F.regexp_replace(F.translate(F.lower(F.trim(c)), ACCENTS_LOWER, PLAIN_LOWER), r"[\s\-_]", "")


def _fold_py(name: str) -> str:
    table = str.maketrans(ACCENTS_LOWER, PLAIN_LOWER)
    return re.sub(r"[\s\-_]", "", name.strip().lower().translate(table))


def roster_trailer_scan(spark: SparkSession, path: str, columns: Sequence[str], sep: str = ";",
                        encoding: str = "ISO-8859-1", trailer_lines: int = 2) -> DataFrame:
    """Stack per-site files dropping the header and exactly the last ``trailer_lines`` of each.

    Fields are matched to the header by name; every data line is kept, even
    one that looks like a footer, and a file of only header and trailer gives
    no rows.
    """
    lines, headers = numbered_lines(spark, path, encoding)
    header = F.transform(F.split("_header", sep), lambda h: fold_header(h))
    # column positions are resolved once per file
    positions = [F.array_position(header, F.lit(_fold_py(c))).cast("int").alias(f"_pos{i}") for i, c in enumerate(columns)]
    data = lines.where((F.col("_no") > 0) & (F.col("_no") < F.col("_n") - trailer_lines))
    rows = data.join(F.broadcast(headers.select("_path", "source_file", *positions)), "_path")
    fields = F.split(F.col("_line"), sep)
    return rows.select("source_file", *[F.get(fields, F.col(f"_pos{i}") - 1).alias(c) for i, c in enumerate(columns)])


def typed_roster_column(name: str, raw: Column) -> Column:
    """A delivered text as the history's column: missing flags are 0, empty texts and unreadable dates null."""
    if name in ROSTER_FLAG_COLUMNS:
        return F.coalesce(F.trim(raw).try_cast("int"), F.lit(0)).alias(name)
    if name == "birth_date":
        t = F.trim(raw)
        return F.coalesce(F.try_to_timestamp(t, F.lit("yyyy-MM-dd")), F.try_to_timestamp(t, F.lit("d/M/yyyy"))).cast("date").alias(name)
    return F.when(raw != "", raw).alias(name)


def conform_roster_deliveries(spark: SparkSession, path: str, sep: str = ";", encoding: str = "UTF-8",
                              synonyms: dict[str, tuple[str, ...]] = ROSTER_SYNONYMS,
                              period_pattern: str = r"(\d{4})[-_]?(\d{2})") -> DataFrame:
    """Typed history rows from monthly delivery files whose headers drift.

    Header names match a column's synonyms ignoring case, accents, spaces and
    hyphens; a missing flag column gives 0 and a missing text column null. The
    period (the 15th) comes from the file name.
    """
    lines, headers = numbered_lines(spark, path, encoding)
    header = F.transform(F.split("_header", sep), lambda h: fold_header(h))
    period = F.make_date(F.regexp_extract("source_file", period_pattern, 1).cast("int"),
                         F.regexp_extract("source_file", period_pattern, 2).cast("int"), F.lit(15))
    # each column's position in the file's header, found once per file
    positions = []
    for col, names in synonyms.items():
        pos = F.coalesce(*[F.nullif(F.array_position(header, F.lit(_fold_py(n))), F.lit(0)) for n in names])
        positions.append(pos.cast("int").alias(f"_pos_{col}"))
    found = headers.select("_path", "source_file", period.alias("period"), *positions)
    rows = lines.where("_no > 0").join(F.broadcast(found), "_path")
    fields = F.split(F.col("_line"), sep)
    cols = {col: F.when(F.col(f"_pos_{col}").isNotNull(), F.get(fields, F.col(f"_pos_{col}") - 1))
            for col in synonyms}
    typed = [typed_roster_column(col, raw) for col, raw in cols.items()]
    return rows.where(F.col("_line") != "").select("period", *typed, "source_file")


def roster_delivery(spark: SparkSession, path: str, period: DateLike, sep: str = ";") -> DataFrame:
    """One month's delivery with a header: the history's columns, and all others by name in the map ``extra``.

    Values may hold separators, quotes and line breaks. Null and empty ones aren't kept in ``extra``.
    """
    raw = (spark.read.option("header", True).option("sep", sep).option("escape", '"').option("multiLine", True).option("lineSep", "\n").csv(path))
    by_name = {_fold_py(c): c for c in reversed(raw.columns)}
    value = lambda name: F.col("`" + name.replace("`", "``") + "`")
    known = {col: next((by_name[_fold_py(n)] for n in names if _fold_py(n) in by_name), None) for col, names in ROSTER_SYNONYMS.items()}
    typed = [typed_roster_column(col, F.lit(None).cast("string") if name is None else value(name)) for col, name in known.items()]
    others = [c for c in raw.columns if c not in {"period", *known.values()}]
    pairs = F.create_map(*[x for c in others for x in (F.lit(c), value(c))]).cast("map<string,string>")
    return raw.select(F.lit(to_date(period)).alias("period"), *typed, F.map_filter(pairs, lambda _, v: v != "").alias("extra"))


ARCHIVE_FIELDS = ("patient_id", "sex", "birth_date", "site_code")


# What opening or reading a damaged, truncated, encrypted or wrongly encoded member can raise.
ARCHIVE_ERRORS = (zipfile.BadZipFile, zlib.error, csv.Error, RuntimeError, EOFError, OSError, ValueError, KeyError)
ARCHIVE_CHUNK = 10_000
ANY_NAME = re.compile("")


def _member_rows(zf: zipfile.ZipFile, rx: re.Pattern, fields: Sequence[str]) -> Iterator[list]:
    for info in zf.infolist():
        if not info.is_dir() and rx.search(info.filename):
            with zf.open(info) as member:
                for rec in csv.DictReader(io.TextIOWrapper(member, "utf-8-sig", newline="")):
                    yield [info.filename, None, *[rec.get(f) for f in fields]]


def _dealt_members(pattern: str):
    """Each matching member of an archive as a small archive of its own, found by the directory at the archive's end."""
    rx = re.compile(pattern)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cols = ["_path", "member", "error", "content"]
        for batch in batches:
            for path, content in zip(batch["_path"], batch["content"]):
                try:
                    with zipfile.ZipFile(io.BytesIO(content)) as zf:
                        at = zf.start_dir
                        for info in zf.infolist():
                            size = 46 + sum(struct.unpack_from("<3H", content, at + 28))
                            # the directory's entry, with its member at the very start
                            entry = content[at:at + 42] + bytes(4) + content[at + 46:at + size]
                            at += size
                            if info.is_dir() or not rx.search(info.filename):
                                continue
                            head = 30 + sum(struct.unpack_from("<2H", content, info.header_offset + 26))
                            data = content[info.header_offset:info.header_offset + head + info.compress_size]
                            end = struct.pack("<4s4H2LH", b"PK\5\6", 0, 0, 1, 1, len(entry), len(data), 0)
                            yield pd.DataFrame([[path, info.filename, None, data + entry + end]], columns=cols)
                except (*ARCHIVE_ERRORS, struct.error) as exc:
                    yield pd.DataFrame([[path, None, f"{type(exc).__name__}: {exc}", None]], columns=cols)

    return deal


def _member_errors(fields: Sequence[str]):
    """Read members through and keep what is wrong with them."""
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for path, error, content in zip(batch["_path"], batch["error"], batch["content"]):
                if content is not None:
                    try:
                        with zipfile.ZipFile(io.BytesIO(content)) as zf:
                            for _ in _member_rows(zf, ANY_NAME, fields):
                                pass
                        continue
                    except ARCHIVE_ERRORS as exc:
                        error = f"{type(exc).__name__}: {exc}"
                found.append([path, error])
            yield pd.DataFrame(found, columns=["_path", "error"])

    return check


def _archive_rows(fields: Sequence[str]):
    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["_path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    rows = _member_rows(zf, ANY_NAME, fields)
                    while chunk := list(islice(rows, ARCHIVE_CHUNK)):
                        yield pd.DataFrame([[path, *row] for row in chunk], columns=["_path", "member", "error", *fields])

    return expand


def archive_ingest(spark: SparkSession, path: str, member_pattern: str = r"(?i)\.csv$",
                   fields: Sequence[str] = ARCHIVE_FIELDS, glob: str | None = None) -> DataFrame:
    """Rows of every member file matching ``member_pattern`` in every zip archive under ``path``.

    One task finds an archive's members; they are then dealt to all tasks, still compressed.
    Unreadable archives (truncated, damaged, encrypted, not a zip) yield one row with ``error`` set
    and no data, also if only one member is damaged; ``readable_rows`` and ``unreadable_archives`` split them.
    Spark reads an archive as one value, so it can have up to 2 GB, and skips files without any content.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    archives = reader.load(path).select(F.col("path").alias("_path"), "content")
    members = archives.mapInPandas(_dealt_members(member_pattern), "_path string, member string, error string, content binary").repartition("_path", "member")
    broken = members.mapInPandas(_member_errors(fields), "_path string, error string").groupBy("_path").agg(F.min(F.left("error", F.lit(500))).alias("error"))
    # one short row for a broken file at most, and the driver lists all files anyway
    sound = members.join(F.broadcast(broken.select("_path")), "_path", "left_anti")
    schema = T.StructType([T.StructField(f, T.StringType()) for f in ("_path", "member", "error", *fields)])
    out = sound.mapInPandas(_archive_rows(fields), schema).unionByName(broken, allowMissingColumns=True)
    return out.select(F.regexp_extract("_path", r"([^/]+)$", 1).alias("archive"), "member", "error", *fields)


def readable_rows(expanded: DataFrame) -> DataFrame:
    return expanded.where(F.col("error").isNull()).drop("error")


def unreadable_archives(expanded: DataFrame) -> DataFrame:
    return expanded.where(F.col("error").isNotNull()).select("archive", "error").distinct()


_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _col_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _texts(element: ElementTree.Element) -> str:
    return "".join(t.text or "" for t in element.iter(f"{{{_NS['m']}}}t"))


def _elements(zf: zipfile.ZipFile, part: str, tag: str) -> Iterator[ElementTree.Element]:
    """Elements named ``tag`` of one part of a workbook, each forgotten once the next is asked for."""
    open_ones: list[ElementTree.Element] = []
    with zf.open(part) as source:
        for event, element in ElementTree.iterparse(source, ("start", "end")):
            if event == "start":
                open_ones.append(element)
                continue
            open_ones.pop()
            if element.tag == f"{{{_NS['m']}}}{tag}":
                yield element
                open_ones[-1].clear()


def _sheet_part(zf: zipfile.ZipFile, sheet: str) -> str | None:
    """Name of the part that holds a sheet, or None when the workbook lacks it."""
    rid = None
    for s in ElementTree.fromstring(zf.read("xl/workbook.xml")).iterfind("m:sheets/m:sheet", _NS):
        if s.get("name") == sheet:
            rid = s.get(f"{{{_NS['r']}}}id")
    if rid is None:
        return None
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iterfind("rel:Relationship", _NS) if r.get("Id") == rid).lstrip("/")
    return target if target.startswith("xl/") else f"xl/{target}"


def sheet_rows(zf: zipfile.ZipFile, part: str) -> Iterator[list[str | None]]:
    """Cell texts of a sheet, row by row as they are read; only the workbook's shared texts stay in memory."""
    shared = [_texts(si) for si in _elements(zf, "xl/sharedStrings.xml", "si")] if "xl/sharedStrings.xml" in zf.namelist() else []
    for row in _elements(zf, part, "row"):
        cells: dict[int, str | None] = {}
        for c in row.iterfind("m:c", _NS):
            if c.get("t") == "inlineStr":
                value = _texts(c)
            else:
                value = c.findtext("m:v", None, _NS)
                if c.get("t") == "s" and value is not None:
                    value = shared[int(value)]
            cells[_col_index(c.get("r", "A"))] = value
        yield [cells.get(i) for i in range(max(cells) + 1 if cells else 0)]


def _workbook_rows(sheet: str, columns: Sequence[str]):
    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cols = ["file", "row_no", "missing_sheet", *columns]
        for batch in batches:
            for name, content in zip(batch["file"], batch["content"]):
                try:
                    with zipfile.ZipFile(io.BytesIO(content)) as zf:
                        part = _sheet_part(zf, sheet)
                        if part is None:
                            raise KeyError(sheet)
                        for _ in sheet_rows(zf, part):  # a damaged sheet gives no rows at all
                            pass
                        rows = sheet_rows(zf, part)
                        header = [(h or "").strip() for h in next(rows, [])]
                        at = [header.index(c) if c in header else len(header) for c in columns]
                        numbered = enumerate(rows, start=1)
                        while chunk := list(islice(numbered, ARCHIVE_CHUNK)):
                            yield pd.DataFrame([[name, i, False, *[row[p] if p < min(len(row), len(header)) else None for p in at]]
                                                for i, row in chunk], columns=cols)
                except (*ARCHIVE_ERRORS, ElementTree.ParseError, StopIteration, IndexError):
                    yield pd.DataFrame([[name, None, True, *[None] * len(columns)]], columns=cols)

    return expand


def workbook_ingest(spark: SparkSession, path: str, sheet: str, columns: Sequence[str],
                    glob: str = "*.xlsx") -> DataFrame:
    """Text cells of one named sheet of every workbook under ``path``, matched to its header.

    Workbooks lacking the sheet yield one row with ``missing_sheet`` true; use
    ``workbook_rows`` and ``workbooks_missing_sheet`` to split them.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
             .select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file"), "content"))
    schema = T.StructType([T.StructField("file", T.StringType()), T.StructField("row_no", T.IntegerType()),
                           T.StructField("missing_sheet", T.BooleanType())]
                          + [T.StructField(c, T.StringType()) for c in columns])
    return files.mapInPandas(_workbook_rows(sheet, columns), schema)


def workbook_rows(expanded: DataFrame) -> DataFrame:
    return expanded.where(~F.col("missing_sheet")).drop("missing_sheet")


def workbooks_missing_sheet(expanded: DataFrame) -> DataFrame:
    return expanded.where(F.col("missing_sheet")).select("file").distinct()

