"""The command line lists every job with a description."""

from gridspark.cli import jobs, main


def test_every_job_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(jobs()) and len(out) > 50
    assert all(len(line.split(None, 1)) == 2 for line in out)
