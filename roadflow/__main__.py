"""``python -m roadflow <job> ...``: see :mod:`roadflow.jobs`."""

from roadflow.jobs import main

main()
