SELECT * FROM ${structuring_suspects}
