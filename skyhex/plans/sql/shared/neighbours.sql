SELECT cell, 'hx6:' || (a + da) || ':' || (b + db) AS neighbour
FROM centres, (VALUES (2, 0), (-2, 0), (1, 1), (1, -1), (-1, 1), (-1, -1)) steps(da, db)
WHERE abs(a + da) < 100000 AND abs(b + db) < 100000
