SELECT * FROM ${staged_labs}
