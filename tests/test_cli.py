"""The command-line runner finds jobs by name."""


def test_cli_runs_a_job(spark, data_dir, capsys):
    from meteoloom.__main__ import main

    assert main(["latest_observed", f"{data_dir}/sf0.001", "--show", "3"]) == 0
    assert "latest_observed_date" in capsys.readouterr().out
