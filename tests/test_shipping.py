"""Check that task code is serialized by value, so executors do not need the package installed."""

import importlib
import inspect
import pkgutil
import subprocess
import sys

from pyspark import cloudpickle

import tallyforge

LOAD_WITHOUT_PACKAGE = "import pickle, sys; sys.modules['tallyforge'] = None; pickle.load(sys.stdin.buffer)"


def test_functions_unpickle_without_package_installed():
    module_infos = pkgutil.walk_packages(tallyforge.__path__, "tallyforge.")
    modules = [
        importlib.import_module(module.name)
        for module in module_infos
        if module.name.count(".") > 1
    ]
    members = (
        member
        for module in modules
        if ".plans" not in module.__name__
        for member in vars(module).values()
    )
    functions = [member for member in members if inspect.isfunction(member)]
    subprocess.run(
        [sys.executable, "-c", LOAD_WITHOUT_PACKAGE],
        input=cloudpickle.dumps(functions),
        check=True,
    )
