"""Job logic over DataFrames: page parsing, marks, images, artifacts, register, work lists, navigations."""
