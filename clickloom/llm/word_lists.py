"""Small word lists for English, German, French and Spanish. Operators that use them also accept custom lists."""

# The most common function words of each language.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

# Common given names.
GIVEN_NAMES = frozenset("""
    alice ana andreas anna antonio barbara bob camille carlos carmen charles claire daniel david elizabeth emily emma
    francisco françois hans isabel jacques james jane javier jean jennifer john jose josé juan julia jürgen karen klaus
    laura linda lucas luis manuel maria marie maría mary michael michel monika nathalie nicolas olivia patricia paul
    pedro peter petra philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang
    """.split())

# Common family names.
FAMILY_NAMES = frozenset("""
    becker bernard brown davis dubois dupont durand fernández fischer garcia garcía gonzález hoffmann johnson jones
    lefebvre leroy lópez martin martínez meyer miller moreau müller pérez petit rodríguez sánchez schmidt schneider
    smith taylor wagner weber williams wilson
    """.split())
