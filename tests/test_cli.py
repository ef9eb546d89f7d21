import pytest

import loantrail
from loantrail import cli
from tests.support import month


@pytest.mark.parametrize("name", loantrail.__all__)
def test_job_help_shows_docstring(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert getattr(loantrail, name).__doc__.split()[0] in capsys.readouterr().out


def test_top_level_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["--help"])
    assert set(loantrail.__all__) <= set(capsys.readouterr().out.split())
