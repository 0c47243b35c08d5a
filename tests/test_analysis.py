"""End-to-end tests of the analysis through the Python API and the CLI."""

import pytest

from reelrank.cli import main
from reelrank.sources.outputs import Table
from tests.support import table


def test_cli_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {"recommend_by_title", "stream_user_seeds"} <= set(
        capsys.readouterr().out.split()
    )
