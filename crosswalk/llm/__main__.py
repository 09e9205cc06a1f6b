"""Entry point for ``python -m crosswalk.llm``."""

from crosswalk.llm.cli import main

if __name__ == "__main__":
    main()
