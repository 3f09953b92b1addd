"""Entry point for ``python -m firmscope`` and ``spark-submit``."""

from firmscope.cli import main

if __name__ == "__main__":
    main()
