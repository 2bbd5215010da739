"""Expressions shared by the jobs. All of them run inside the JVM.

Expressions applied to every order field are built as SQL strings, which need a single JVM call,
whereas a `Column` tree needs several calls per node. The rest are `Column` objects.
"""
