"""Entry point of ``python -m gaugelake.llm`` and of ``spark-submit``."""

from gaugelake.llm.cli import main

if __name__ == "__main__":
    main()
