import os
import tempfile

import duckdb
import pytest

from carelake.session import build_session

TABLES = (
    "roster", "encounters", "lab_results", "lab_lines", "authorizations", "admissions",
    "dental_visits", "staff", "codebook", "sheet_payloads", "load_ledger", "mail_messages",
    "queue_tickets", "payments", "invoice_items", "feed_rows",
)


def data_root(sf: str = "sf0.01") -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="carelake-test-")
    session = build_session(
        "local[4]", "carelake-tests",
        {"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
         "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
         "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


def duck_over(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(root):
    return duck_over(root)


# The dirty copy of the tables: nulls, repeated rows and repeated keys.
@pytest.fixture(scope="session")
def odd_root():
    return data_root("odd")


@pytest.fixture(scope="session")
def odd_duck(odd_root):
    return duck_over(odd_root)


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="carelake-run-")
