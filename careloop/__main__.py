"""Entry point for ``python -m careloop`` and for spark-submit."""

from careloop.cli import main

if __name__ == "__main__":
    main()
