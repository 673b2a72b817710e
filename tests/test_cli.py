"""The command line entry point: exit status, skip mode, refusal to overwrite its input."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args):
    env = dict(os.environ, PYTHONPATH=ROOT)
    return subprocess.run([sys.executable, "-m", "logtally", *args, "--master", "local[2]"],
                          env=env, capture_output=True, text=True, timeout=300)


def test_cli_exit_status_and_outputs(scratch):
    src = os.path.join(scratch, "logs")
    os.makedirs(src)
    # Made-up access lines; the third has a single field.
    with open(os.path.join(src, "a.log"), "w") as f:
        f.write("bo login x\nal\tlogin\nbo\nbo login\n")
    bad = run("login-leaderboard", "--input", src, "--output", os.path.join(scratch, "b1"))
    assert bad.returncode == 1 and "fewer than two fields" in bad.stderr
    ok = run("login-leaderboard", "--input", src, "--output", os.path.join(scratch, "b2"),
             "--skip-malformed")
    assert ok.returncode == 0
    parts = sorted(p for p in os.listdir(os.path.join(scratch, "b2")) if p.startswith("part-"))
    text = "".join(open(os.path.join(scratch, "b2", p)).read() for p in parts)
    assert text == "bo\t2\nal\t1\n"
    refused = run("word-count", "--input", src, "--output", src)
    assert refused.returncode == 1 and "overlaps input" in refused.stderr
    assert os.listdir(src) == ["a.log"]
