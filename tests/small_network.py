"""Raw text feeds for seven synthetic users. Each follow's description names its test case."""

FEEDS = {
    "profile_lines": [
        "1,ann,Nurse,1,Chess",
        "2,bob,Bus Conductor,1,Chess",
        "3,ann,Head of Sales,1,Golf",
        "4,dee,Nurse,2,Golf",
        "5,eve,Nurse,0,chess",
        "6,fay,Nurse,1,Golf",
        "10,gus,Nurse,2, Chess",
    ],
    "follow_lines": [
        "1,1,2,1,mutual",
        "2,2,1,1,mutual",
        "3,3,1,1,repeated",
        "4,3,1,1,repeated",
        "5,4,1,1,across regions",
        "6,4,5,1,mutual with region 0",
        "7,5,4,1,mutual with region 0",
        "8,6,2,1,one way",
        "9,6,1,1,second one way",
        "10,10,10,1,self-follow",
        "11,1,99,1,no profile",
        "12,2,99,1,no profile",
        "13,3,99,1,no profile",
        "14,4,98,1,no profile",
    ],
    "activity_lines": [
        "1,1,2,view,997840",
        "2,1,2,view,5",
        "3,1,3,view,10",
        "4,2,1,view,997841",
        "5,3,99,view,100",
        "6,99,1,view,3000",
        "7,10,1,view,2160",
    ],
    "text_lines": ["a  b ", "", "   ", "B a \U0001f3d2 ￮"],
}


def write_feeds(folder, **extra_line_by_feed):
    """Write each feed to a file, appending its optional extra line, and return the paths by feed."""
    paths = {name: folder / f"{name}.txt" for name in FEEDS}
    for name, lines in FEEDS.items():
        extra_lines = [extra_line_by_feed[name]] if name in extra_line_by_feed else []
        paths[name].write_text(
            "".join(f"{line}\n" for line in lines + extra_lines), encoding="utf-8"
        )
    return {name: str(path) for name, path in paths.items()}
