"""The commands on stored tables, run as from a shell."""

from __future__ import annotations

import os

import pytest

from lakecart.__main__ import main
from lakecart.plans import layers


def test_layers_run_one_by_one(spark, data_root, tmp_path):
    events = os.path.join(data_root, "odd", "shop_events.parquet")
    main(["run_layers", events, "--recipe", "lenient", "--layer", "bronze", "--output", f"{tmp_path}/bronze"])
    assert spark.read.parquet(f"{tmp_path}/bronze").count() == spark.read.parquet(events).count()
    main(["run_layers", events, "--recipe", "lenient", "--layer", "silver", "--layer", "gold", "--output", f"{tmp_path}/gold"])
    assert spark.read.parquet(f"{tmp_path}/gold").count() == spark.table(layers.LENIENT.gold).count() > 0


def test_a_version_must_be_named(capsys):
    with pytest.raises(SystemExit):
        main(["restore_events"])
    assert "--version or --time" in capsys.readouterr().err
