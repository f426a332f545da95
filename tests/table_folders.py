"""The folders of input tables that tests run over."""

import os


def data_dirs():
    root = os.environ["TEST_DATA_DIR"]
    dirs = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        dirs.append(odd)
    return dirs
