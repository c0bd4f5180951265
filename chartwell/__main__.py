"""``python -m chartwell``: the command line of ``chartwell.cli``."""

from chartwell.cli import main

main()
