import re
from pathlib import Path

from tillhouse import llm


def test_readme_example_runs(spark, data_root, tmp_path):
    readme = Path(llm.__file__).with_name("README.md").read_text()
    example = re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1]
    exec(example, {"spark": spark, "data": data_root / "sf0.001", "output": tmp_path})
    assert not spark.read.parquet(f"{tmp_path}/clean").isEmpty()
