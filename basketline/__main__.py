"""Entry point for ``python -m basketline`` and ``spark-submit``."""

from basketline.cli import main

if __name__ == "__main__":
    main()
