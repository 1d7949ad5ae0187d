import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from tickframe.llm import packing
from tickframe.session import local_session
spark = local_session(2, 2)
docs = spark.createDataFrame([(1, "some words"), (2, None), (3, "more words " * 3000)], "doc_id long, text string")
print("ROWS", packing.pack_documents(docs).count())
"""


def test_packing_where_workers_have_no_copy_of_the_library(tmp_path):
    """The library is on the path of the program alone; its Python workers start without it."""
    root = Path(__file__).parents[2]
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    kept = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and Path(p).resolve() != root]
    ended = subprocess.run([sys.executable, "-c", SCRIPT, str(root)], cwd=tmp_path, env=env | {"PYTHONPATH": os.pathsep.join(kept)}, capture_output=True, text=True)
    assert "ROWS 4" in ended.stdout, ended.stderr[-2000:]
