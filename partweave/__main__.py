"""``python -m partweave``: see :mod:`partweave.cli`."""

from partweave.cli import main

raise SystemExit(main())
