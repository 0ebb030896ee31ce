"""Entry point for ``spark-submit``. Accepts the same commands as ``python -m beatbook``."""

from beatbook.cli import main

if __name__ == "__main__":
    main()
