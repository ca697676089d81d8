from datetime import date

import pytest

from tripwise.catalog import JOBS
from tripwise.cli import main, read_config
from tripwise.config import Config


def test_list_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS) and all(
        line.endswith(".") for line in lines
    )


def test_cli_settings_override_config_file(tmp_path):
    config_path = tmp_path / "run.toml"
    config_path.write_text("seed = 1\nknn_k = [5, 7]\nextract_start = 2018-11-01")
    expected = Config(
        seed=2, cap_method="oldest", knn_k=(5, 7), extract_start=date(2018, 11, 1)
    )
    assert read_config(config_path, ["seed=2", "cap_method=oldest"]) == expected


@pytest.mark.parametrize(
    "assignment",
    [
        "sead=1",
        "cap_method='newest'",
        "test_share=1.0",
        "folds=1",
        "knn_k=[]",
        "seed",
        "tuning_score=auc",
    ],
)
def test_rejects_invalid_settings(assignment):
    with pytest.raises(ValueError):
        read_config(None, [assignment])


def test_stage_runs_standalone(spark, small_dir, output):
    assert main(["stage", "split", "--data", small_dir, "--output", output]) == 0
    assert "side" in spark.read.parquet(f"{output}/split").columns
