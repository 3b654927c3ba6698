"""Entry point for ``python -m kinlist`` and for ``spark-submit``."""

from kinlist.cli import main

if __name__ == "__main__":
    main()
