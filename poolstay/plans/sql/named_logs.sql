-- uses: bronze_normalize
SELECT *,
    CASE topic0
        WHEN '0x7a53080ba414158be7ec69b987b5fb7d07dee101fe85488f0853ae16239d0bde' THEN 'Mint'
        WHEN '0x0c396cd989a39f4459b5fa1aed6a9a8dcdbc45908acfd67e028cd568da98982c' THEN 'Burn'
        WHEN '0xc42079f94a6350d7e6235f29174924f928cc2ac818eb64fed8004e115fbcca67' THEN 'Swap'
        WHEN '0x98636036cb66a9c19a37435efc1e90142190214e8abeb821bdba3f2990dd4c95' THEN 'Initialize'
        WHEN '0x70935338e69775456a85ddef226c395fb668b63fa0115f5f20610b388e6ca9c0' THEN 'Collect'
        WHEN '0xbdbdb71d7860376ba52b25a5028beea23581364a40522f6bcfb86bb1f2dca633' THEN 'Flash'
        WHEN '0xac49e518f90a358f652e4400164f05a5d8f7e35e7747279bc3a93dbf584e125a'
            THEN 'IncreaseObservationCardinalityNext'
    END AS event_name
FROM bronze_normalize
