"""Loading CSV exports: text fidelity, order, and every way to fail. All rows are made up for the tests."""

import pytest

from fleetspark.schemas import LOAD_ORDER, OPERATIONAL_SCHEMAS
from fleetspark.sources.exports import load_exports

ROWS = {
    "products": '1,"a, ""b""\n c ",,"",é\n1,A,x,y,z\n',
    "airports": "13,Hub,Here\n",
    "technicians": "1,T,,13\n",
    "engines": "1,M,T,C,,2020-01-31\n",
    "maintenance_actions": "1,1,1,done ,2024-01-01\n",
    "engine_orders": "1,1,-12.50,2024-01-01,13,1\n",
    "shipments": "",
}


@pytest.fixture
def files(tmp_path):
    for name in LOAD_ORDER:
        header = ",".join(c.split()[0] for c in OPERATIONAL_SCHEMAS[name].replace("(18,2)", "").split(", "))
        (tmp_path / f"{name}.csv").write_text(f"{header}\n{ROWS[name]}", encoding="utf-8")
    return [(name, str(tmp_path / f"{name}.csv")) for name in LOAD_ORDER]


def test_exports_load_in_order_and_only_once(spark, files, tmp_path):
    store = str(tmp_path / "store")
    got = {(r["table_name"], r["column_name"]): tuple(r)[3:] for r in load_exports(spark, files, store).collect()}
    assert got["products", "product_id"] == (2, 0, 1, None)
    assert got["products", "product_type"] == (2, 0, 2, 11)
    assert got["products", "location"] == (2, 1, 1, 1)
    assert got["maintenance_actions", "action_taken"] == (1, 0, 1, 5)
    assert got["shipments", "shipment_id"] == (0, 0, 0, None)
    assert spark.read.parquet(f"{store}/products").where("product_type = 'a, \"b\"\n c '").count() == 1
    with pytest.raises(ValueError, match="products"):
        load_exports(spark, files, store)
    assert spark.read.parquet(f"{store}/products").count() == 2


@pytest.mark.parametrize("damage", ["value", "header", "missing"])
def test_a_damaged_export_stops_the_load(spark, files, tmp_path, damage):
    path = tmp_path / "technicians.csv"
    text = path.read_text()
    path.write_text(text + "x,T,,13\n" if damage == "value" else text.replace("specialty", "skill"))
    if damage == "missing":
        files[2] = ("technicians", str(tmp_path / "absent.csv"))
    store = tmp_path / "store"
    with pytest.raises(Exception):
        load_exports(spark, files, str(store))
    assert spark.read.parquet(f"{store}/airports").count() == 1
    assert not (store / "technicians").exists() or spark.read.parquet(f"{store}/technicians").count() == 0
    assert not (store / "engines").exists()
