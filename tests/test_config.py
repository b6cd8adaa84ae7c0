from pathlib import Path

import pytest

from tillhouse.config import load_config


def test_config_file_and_overrides_are_merged_over_defaults(tmp_path):
    path = tmp_path / "shop.toml"
    path.write_text("""
        landing.root = "hdfs://cluster/landing"
        files.calendar.enabled = false
        files.stores.path = "file:/masters/stores"
        files.promotions.table = "promotions"
        rules.transactions.has_store = "store_id IS NOT NULL"
        """)
    config = load_config(
        path, rules={"transactions": {"valid_quantity": "quantity > 1"}}
    )
    assert {name: feed.path for name, feed in config.files.items()} == {
        "transactions": "hdfs://cluster/landing/transactions",
        "regions": "hdfs://cluster/landing/regions",
        "stores": "file:/masters/stores",
        "promotions": "hdfs://cluster/landing/promotions",
    }
    rules = list(config.rules["transactions"].values())
    assert rules == [
        "transaction_id IS NOT NULL",
        "quantity > 1",
        "store_id IS NOT NULL",
    ]


@pytest.mark.parametrize(
    "overrides",
    [
        {"rule": {}},
        {"rules": {"transaction": {"never_applied": "false"}}},
        {"warehouse": {"folder": "x"}},
        {"warehouse": {"catalog": "retail-eu"}},
        {"files": {"stores": {"typo": 1}}},
        {"files": {"stores": {"on_drift": "ignore"}}},
    ],
)
def test_rejects_invalid_settings(overrides):
    with pytest.raises((TypeError, ValueError)):
        load_config(**overrides)


def test_example_production_config_is_valid():
    config = load_config(Path(__file__).parents[1] / "examples" / "production.toml")
    assert config.broker.format == "kafka" and "broker-password" not in repr(config)
    assert (
        len(config.governance.assignments)
        == len(load_config().governance.assignments) + 1
    )
    assert len(config.governance.bindings) == len(load_config().governance.bindings) + 1
