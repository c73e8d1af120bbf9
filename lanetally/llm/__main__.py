"""Run a text job from the command line: ``python -m lanetally.llm JOB DATA_DIR [options]``."""

from lanetally.cli import main
from lanetally.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
