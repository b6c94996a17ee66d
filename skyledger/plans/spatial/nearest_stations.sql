SELECT id, row_number() OVER (PARTITION BY id ORDER BY distance_m, other_id)::INT AS neighbour_rank,
       other_id AS neighbour_id, distance_m
FROM distances
QUALIFY neighbour_rank <= 5
